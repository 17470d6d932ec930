-- The AUC by the Mann-Whitney rank sum, tied scores sharing their mean rank.
-- uses: early_risk_scores
WITH ranked AS (
    SELECT
        churn_by_90,
        (rank() OVER (ORDER BY risk) + count(*) OVER (ORDER BY risk)) / 2 AS mean_rank
    FROM early_risk_scores
)
SELECT
    count(*) FILTER (churn_by_90 = 1) AS n_churn,
    count(*) FILTER (churn_by_90 = 0) AS n_stay,
    (sum(mean_rank * churn_by_90) - n_churn * (n_churn + 1) / 2)
        / nullif(n_churn * n_stay, 0) AS auc
FROM ranked
