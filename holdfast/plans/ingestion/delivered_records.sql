-- The distinct deliveries of the four staged tables in one layout.
SELECT 'dim_merchants' AS table_name, merchant_id AS row_id, * FROM staged_merchants
UNION BY NAME
SELECT 'fact_subscription_events' AS table_name, * RENAME (event_id AS row_id)
FROM staged_subscription_events
UNION BY NAME
SELECT 'fact_app_events' AS table_name, * RENAME (event_id AS row_id) FROM staged_app_events
UNION BY NAME
SELECT 'fact_recovered_sales_daily' AS table_name, * RENAME (id AS row_id)
FROM staged_recovered_sales
