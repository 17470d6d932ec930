-- The rows that would break each constraint if the staged rows were loaded unchecked.
-- uses: stored_records, delivered_records
WITH combined AS (
    FROM stored_records UNION ALL BY NAME FROM delivered_records
), declared (table_name, key_column, required) AS (
    VALUES
        ('dim_merchants', 'merchant_id', ['install_date']),
        ('fact_subscription_events', 'event_id', ['merchant_id', 'event_timestamp', 'event_type']),
        ('fact_app_events', 'event_id', ['merchant_id', 'event_timestamp', 'event_type']),
        ('fact_recovered_sales_daily', 'id', ['merchant_id', 'event_date', 'recovered_sales_nzd'])
), rules AS (
    SELECT table_name, 'primary_key' AS rule, key_column AS column_name FROM declared
    UNION ALL
    SELECT table_name, 'foreign_key', 'merchant_id' FROM declared WHERE table_name LIKE 'fact%'
    UNION ALL
    SELECT table_name, 'not_null', unnest(required) FROM declared
), known AS (
    SELECT DISTINCT merchant_id AS known_id FROM combined WHERE table_name = 'dim_merchants'
)
SELECT
    table_name,
    rule,
    column_name,
    count(combined.table_name) AS n_rows,
    CASE
        WHEN rule = 'primary_key' THEN n_rows - count(DISTINCT row_id)
        WHEN rule = 'foreign_key' THEN count(merchant_id) - count(known_id)
        ELSE n_rows - CASE column_name
            WHEN 'install_date' THEN count(install_date)
            WHEN 'merchant_id' THEN count(merchant_id)
            WHEN 'event_timestamp' THEN count(event_timestamp)
            WHEN 'event_type' THEN count(event_type)
            WHEN 'event_date' THEN count(event_date)
            ELSE count(recovered_sales_nzd)
        END
    END AS n_violations
FROM rules
LEFT JOIN combined USING (table_name)
LEFT JOIN known ON known_id = merchant_id
GROUP BY table_name, rule, column_name
