-- Churn with and without technical friction and low realised value.
-- uses: training_cohort
SELECT
    9 * sms_failed_30d > sms_sent_30d OR integration_errors_30d >= 2 AS friction,
    round(recovered_sales_30d, 2) < 29 AS low_value,
    count(*) AS n,
    sum(churn_by_90)::BIGINT AS n_churn,
    n_churn / n AS churn_rate,
    29 * n_churn::DOUBLE AS lost_mrr,
    n_churn / (SELECT nullif(sum(churn_by_90), 0) FROM training_cohort) AS share_of_churn
FROM training_cohort
GROUP BY friction, low_value
