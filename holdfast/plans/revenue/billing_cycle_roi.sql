-- Sales against the price for each complete 30-day cycle.
-- uses: pro_periods
WITH numbered AS (
    SELECT *, unnest(range(1, (DATE '2025-02-01' - start_ts::DATE) // 30 + 1))::INT AS cycle_no
    FROM pro_periods
), totals AS (
    SELECT
        merchant_id,
        period_no,
        cycle_no,
        start_ts::DATE + 30 * (cycle_no - 1) AS cycle_start,
        round(sum(if(event_date - cycle_start BETWEEN 0 AND 29, recovered_sales_nzd, 0)), 2)
            AS recovered_sales,
        monthly_price
    FROM numbered
    LEFT JOIN fact_recovered_sales_daily USING (merchant_id)
    WHERE end_ts IS NULL OR cycle_start + 29 < end_ts::DATE
    GROUP BY merchant_id, period_no, cycle_no, cycle_start, monthly_price
)
SELECT
    * EXCLUDE (monthly_price),
    if(monthly_price > 0, recovered_sales / monthly_price, NULL) AS roi,
    cycle_no - coalesce(max(cycle_no) FILTER (recovered_sales >= monthly_price) OVER (
        PARTITION BY merchant_id, period_no ORDER BY cycle_no
    ), 0) AS losing_streak
FROM totals
