-- The riskiest tenth.
-- uses: ranked_scores
SELECT merchant_id, position, risk, churn_by_90
FROM ranked_scores
WHERE position <= greatest(1, all_rows // 10)
