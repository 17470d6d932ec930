-- The share of each month's cancelled merchants that came back within 30, 60 and 90 days.
-- uses: pro_periods
WITH cancels AS (
    SELECT
        merchant_id,
        end_ts::DATE AS cancel_date,
        (lead(start_ts) OVER (PARTITION BY merchant_id ORDER BY period_no))::DATE AS return_date
    FROM pro_periods
)
SELECT
    date_trunc('month', cancel_date)::DATE AS cancel_month,
    within_days,
    count(DISTINCT merchant_id) AS n_cancelled,
    count(DISTINCT merchant_id) FILTER (return_date <= cancel_date + within_days) AS n_returned,
    n_returned / n_cancelled AS winback_rate
FROM (SELECT *, unnest([30, 60, 90]) AS within_days FROM cancels)
WHERE cancel_date + within_days < '2025-02-01'
GROUP BY cancel_month, within_days
