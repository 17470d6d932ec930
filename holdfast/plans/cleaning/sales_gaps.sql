-- The runs of missing days between two days with sales.
WITH present AS (SELECT DISTINCT merchant_id, event_date FROM fact_recovered_sales_daily)
SELECT
    earlier.merchant_id,
    earlier.event_date + 1 AS gap_start,
    later.event_date - 1 AS gap_end,
    gap_end - gap_start + 1 AS n_days
FROM present AS earlier
ASOF JOIN present AS later
    ON earlier.merchant_id = later.merchant_id AND earlier.event_date < later.event_date
WHERE n_days > 0
