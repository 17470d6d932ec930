-- Sales with their month's fixed factor divided out.
SELECT
    id,
    merchant_id,
    event_date,
    (CASE WHEN month(event_date) >= 11 THEN 1.35 WHEN month(event_date) = 1 THEN 0.85 ELSE 1 END)
        ::DOUBLE AS factor,
    recovered_sales_nzd / factor AS adjusted_sales
FROM fact_recovered_sales_daily
