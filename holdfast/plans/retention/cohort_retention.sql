-- The share of each month's new Pro merchants that is paying at the close of each later month.
-- uses: period_months
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(DISTINCT merchant_id) AS cohort_size,
    count(DISTINCT merchant_id) FILTER (open_at_close) AS n_retained,
    n_retained / cohort_size AS retention
FROM (SELECT *, min(month_start) OVER (PARTITION BY merchant_id) AS cohort_month FROM period_months)
GROUP BY cohort_month, month_start
