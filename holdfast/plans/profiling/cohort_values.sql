-- One row per Pro merchant and numeric feature.
-- uses: merchant_health_features
SELECT merchant_id, install_date, churn_by_90, feature, value
FROM (FROM merchant_health_features WHERE is_pro_by_pred = 1)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_30d$|^days_since')))
