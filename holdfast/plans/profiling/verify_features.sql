-- Merchants per Pro flag and label, with the totals of the whole table.
-- uses: merchant_health_features
SELECT DISTINCT
    is_pro_by_pred,
    churn_by_90,
    count(*) OVER (PARTITION BY is_pro_by_pred, churn_by_90) AS n,
    count(*) OVER () AS n_rows,
    count(*) FILTER (churn_by_90 = 1) OVER () AS n_churn,
    n_churn / n_rows AS churn_rate
FROM merchant_health_features
