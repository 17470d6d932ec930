-- The early scores from the riskiest down, with the totals that rates are measured against.
-- uses: early_risk_scores
SELECT
    *,
    row_number() OVER (ORDER BY risk DESC, merchant_id) AS position,
    count(*) OVER () AS all_rows,
    nullif(sum(churn_by_90) OVER (), 0) AS all_churners
FROM early_risk_scores
