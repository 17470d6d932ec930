-- Weights under which churners and stayers count equally.
-- uses: training_cohort
SELECT
    merchant_id,
    churn_by_90,
    count(*) OVER ()
        / (count(DISTINCT churn_by_90) OVER () * count(*) OVER (PARTITION BY churn_by_90)) AS weight
FROM training_cohort
