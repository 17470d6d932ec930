-- Precision, recall and lift among the riskiest few percent.
-- uses: ranked_scores
WITH cuts AS (
    SELECT *, greatest(1, all_rows * top_percent // 100) AS n_top
    FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_percent FROM ranked_scores)
)
SELECT
    top_percent,
    n_top,
    sum(churn_by_90)::BIGINT AS n_hit,
    n_hit / n_top AS precision,
    n_hit / all_churners AS recall,
    (n_hit / n_top) / (all_churners / all_rows) AS lift
FROM cuts
WHERE position <= n_top
GROUP BY top_percent, n_top, all_rows, all_churners
