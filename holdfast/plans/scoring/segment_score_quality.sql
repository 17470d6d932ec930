-- Ranking and calibration of the early scores within each country, channel and industry.
-- uses: early_risk_scores
WITH ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM (FROM early_risk_scores JOIN dim_merchants USING (merchant_id))
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (country, acquisition_channel, industry))
    WINDOW upward AS (PARTITION BY dimension, segment ORDER BY risk)
)
SELECT
    dimension,
    segment,
    count(*) AS n,
    sum(churn_by_90)::BIGINT AS n_churn,
    avg(risk) AS mean_risk,
    avg((risk - churn_by_90) ^ 2) AS brier,
    (sum(mean_rank * churn_by_90) - n_churn * (n_churn + 1) / 2)
        / nullif(n_churn * (n - n_churn), 0) AS auc
FROM ranked
GROUP BY dimension, segment
