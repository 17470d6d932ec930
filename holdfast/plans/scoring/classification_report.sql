-- Precision, recall and F1 per label, with accuracy and both averages.
-- uses: early_risk_scores
WITH per_label AS (
    SELECT
        outcome::TEXT AS row_name,
        count(*) FILTER (churn_by_90 = outcome) AS size,
        count(*) FILTER (churn_by_90 = predicted) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = outcome), 0), 0) AS p,
        coalesce(hits / nullif(size, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM range(2) AS outcomes (outcome)
    LEFT JOIN early_risk_scores ON outcome IN (churn_by_90, predicted)
    GROUP BY outcome
), weighted AS (
    SELECT *, coalesce(size / nullif(sum(size) OVER (), 0), 0) AS w FROM per_label
)
SELECT row_name, p AS precision, r AS recall, f AS f1, size AS support FROM weighted
UNION ALL SELECT 'accuracy', NULL, NULL, sum(w * r), sum(size)::BIGINT FROM weighted
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT FROM weighted
UNION ALL SELECT 'weighted avg', sum(w * p), sum(w * r), sum(w * f), sum(size)::BIGINT FROM weighted
