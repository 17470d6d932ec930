-- Churn in each fifth of each numeric feature.
-- uses: cohort_values
WITH banded AS (
    SELECT
        feature,
        churn_by_90,
        round(value, 6) AS rounded,
        rank() OVER (PARTITION BY feature ORDER BY rounded NULLS LAST) - 1 AS smaller,
        if(value IS NULL, 0, 1 + 5 * smaller // count(value) OVER (PARTITION BY feature)) AS band
    FROM cohort_values
)
SELECT
    feature,
    band::INT AS band,
    min(rounded) AS min_value,
    max(rounded) AS max_value,
    count(*) AS n,
    sum(churn_by_90)::BIGINT AS n_churn,
    n_churn / n AS churn_rate
FROM banded
GROUP BY feature, band
