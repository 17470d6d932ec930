-- The feature table with each Pro merchant's early risk.
-- uses: merchant_health_features, early_risk_scores
SELECT merchant_health_features.*, risk
FROM merchant_health_features
LEFT JOIN early_risk_scores USING (merchant_id)
