-- The rows of the four stored tables in one layout.
SELECT 'dim_merchants' AS table_name, merchant_id AS row_id, * FROM dim_merchants
UNION ALL BY NAME
SELECT 'fact_subscription_events' AS table_name, * RENAME (event_id AS row_id)
FROM fact_subscription_events
UNION ALL BY NAME
SELECT 'fact_app_events' AS table_name, * RENAME (event_id AS row_id) FROM fact_app_events
UNION ALL BY NAME
SELECT 'fact_recovered_sales_daily' AS table_name, * RENAME (id AS row_id)
FROM fact_recovered_sales_daily
