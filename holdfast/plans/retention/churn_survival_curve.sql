-- The Kaplan-Meier curve of first subscriptions per channel.
-- uses: pro_periods
WITH durations AS (
    SELECT
        acquisition_channel,
        (least(end_ts::DATE, DATE '2025-02-01') - start_ts::DATE)::INT AS duration_days,
        count(*) AS n,
        count(*) FILTER (end_ts < '2025-02-01') AS n_cancelled
    FROM pro_periods
    JOIN dim_merchants USING (merchant_id)
    WHERE period_no = 1 AND start_ts < '2025-02-01'
    GROUP BY ALL
), hazards AS (
    SELECT
        acquisition_channel,
        duration_days,
        (sum(n) OVER (PARTITION BY acquisition_channel ORDER BY duration_days DESC))::BIGINT
            AS n_at_risk,
        n_cancelled,
        n - n_cancelled AS n_censored,
        n_cancelled / n_at_risk AS hazard
    FROM durations
)
SELECT
    *,
    product(1 - hazard) OVER (PARTITION BY acquisition_channel ORDER BY duration_days) AS survival
FROM hazards
