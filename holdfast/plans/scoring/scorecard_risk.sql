-- The scorecard on every merchant's first 90 days.
-- uses: horizon_roi, activity_rates
WITH scored AS (
    SELECT
        *,
        0.55 - 1.7 * (roi - 1) + 3.6 * (fail_rate - 0.10)
            + 1.8 * (integration_error_rate - 0.06) AS log_odds
    FROM horizon_roi
    JOIN activity_rates USING (merchant_id)
)
SELECT
    merchant_id,
    roi,
    fail_rate,
    integration_error_rate,
    least(0.95, greatest(0.03, (1 + tanh(log_odds / 2)) / 2)) AS risk
FROM scored
