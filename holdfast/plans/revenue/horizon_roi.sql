-- Each merchant's sales in its first 90 days against three months of the Pro price.
SELECT
    merchant_id,
    sum(if(event_date - install_date BETWEEN 0 AND 89, recovered_sales_nzd, 0)) AS recovered_sales,
    recovered_sales / 87 AS roi
FROM dim_merchants
LEFT JOIN fact_recovered_sales_daily USING (merchant_id)
GROUP BY merchant_id
