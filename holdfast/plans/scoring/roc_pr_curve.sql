-- The outcome of flagging at each distinct risk.
-- uses: early_risk_scores
SELECT DISTINCT
    dense_rank() OVER downward AS position,
    risk AS threshold,
    count(*) FILTER (churn_by_90 = 1) OVER downward AS tp,
    count(*) FILTER (churn_by_90 = 0) OVER downward AS fp,
    tp / nullif(sum(churn_by_90) OVER (), 0) AS true_positive_rate,
    fp / nullif(sum(1 - churn_by_90) OVER (), 0) AS false_positive_rate,
    tp / (tp + fp) AS precision
FROM early_risk_scores
WINDOW downward AS (ORDER BY risk DESC)
