-- True and false alarms at each threshold, compared as exact decimals.
-- uses: early_risk_scores
WITH decisions AS (
    SELECT *, risk::DECIMAL(7, 6) * 100 >= threshold AS flagged
    FROM range(5, 100, 5) AS thresholds (threshold)
    LEFT JOIN early_risk_scores ON true
)
SELECT
    threshold::INT AS threshold_percent,
    count(*) FILTER (NOT flagged AND churn_by_90 = 0) AS tn,
    count(*) FILTER (flagged AND churn_by_90 = 0) AS fp,
    count(*) FILTER (NOT flagged AND churn_by_90 = 1) AS fn,
    count(*) FILTER (flagged AND churn_by_90 = 1) AS tp
FROM decisions
GROUP BY threshold
