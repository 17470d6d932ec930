-- The Pro merchants' model inputs and label.
-- uses: merchant_health_features
SELECT * EXCLUDE (install_date, prediction_ts, label_ts, is_pro_by_pred)
FROM merchant_health_features
WHERE is_pro_by_pred = 1
