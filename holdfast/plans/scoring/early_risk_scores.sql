-- The scorecard on each Pro merchant's day-45 features.
-- uses: training_cohort
WITH scored AS (
    SELECT
        *,
        coalesce(sms_failed_30d / nullif(sms_sent_30d + sms_failed_30d, 0), 0) AS fail_rate,
        0.55 - 1.7 * (roi_ratio_30d - 1) + 3.6 * (fail_rate - 0.10)
            + 1.8 * (integration_errors_30d / 30 - 0.06) AS log_odds
    FROM training_cohort
)
SELECT
    merchant_id,
    round(least(0.95, greatest(0.03, (1 + tanh(log_odds / 2)) / 2)), 6) AS risk,
    (risk >= 0.5)::INT AS predicted,
    churn_by_90
FROM scored
