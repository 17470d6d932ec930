-- Each paid period in each month from that of its start to the last month of the billing log.
-- uses: pro_periods
WITH spread AS (
    SELECT
        *,
        unnest(generate_series(
            date_trunc('month', start_ts),
            (SELECT max(greatest(start_ts, end_ts)) FROM pro_periods),
            INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM pro_periods
)
SELECT
    *,
    start_ts >= month_start AS starts,
    date_trunc('month', end_ts) = month_start AS ends,
    NOT starts AND coalesce(end_ts >= month_start, true) AS open_at_start,
    coalesce(end_ts >= month_start + INTERVAL 1 MONTH, true) AS open_at_close
FROM spread
