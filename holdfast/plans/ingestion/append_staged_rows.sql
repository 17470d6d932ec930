-- The fate of each delivery.
-- uses: stored_records, delivered_records
WITH screened AS (
    SELECT
        *,
        row_id IS NOT NULL AND merchant_id IS NOT NULL AND CASE table_name
            WHEN 'dim_merchants' THEN install_date IS NOT NULL
            WHEN 'fact_recovered_sales_daily'
                THEN event_date IS NOT NULL AND recovered_sales_nzd IS NOT NULL
            ELSE event_timestamp IS NOT NULL AND event_type IS NOT NULL
        END AS complete
    FROM delivered_records
), known AS (
    SELECT merchant_id FROM dim_merchants
    UNION SELECT merchant_id FROM screened WHERE table_name = 'dim_merchants' AND complete
)
SELECT
    table_name,
    delivery_id,
    row_id,
    CASE
        WHEN NOT complete THEN 'missing_value'
        WHEN EXISTS (
            FROM stored_records AS kept
            WHERE kept.table_name = screened.table_name AND kept.row_id = screened.row_id
        ) THEN 'already_stored'
        WHEN row_number() OVER (
            PARTITION BY table_name, row_id, complete ORDER BY received_at, delivery_id
        ) > 1 THEN 'duplicate_key'
        WHEN merchant_id NOT IN (FROM known) THEN 'unknown_merchant'
        ELSE 'appended'
    END AS status
FROM screened
