-- The cohort, with the merchants that installed before September 2024 as its training rows.
-- uses: merchant_health_features
SELECT *, install_date < '2024-09-01' AS is_training
FROM merchant_health_features
WHERE is_pro_by_pred = 1
