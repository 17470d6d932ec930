-- Predicted against observed churn in each tenth of the ranking.
-- uses: ranked_scores
SELECT
    (1 + 10 * (position - 1) // all_rows)::INT AS decile,
    count(*) AS n,
    sum(churn_by_90)::BIGINT AS n_churn,
    avg(risk) AS mean_risk,
    n_churn / n AS churn_rate,
    churn_rate / (all_churners / all_rows) AS lift,
    sum(sum(churn_by_90)) OVER (ORDER BY min(position)) / all_churners AS captured_share
FROM ranked_scores
GROUP BY decile, all_rows, all_churners
