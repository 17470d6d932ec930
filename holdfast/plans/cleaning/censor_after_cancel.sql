-- The raw app events and sales from before their merchant's first cancel.
-- uses: clean_subscription_events, numbered_app_events
WITH cancels AS (
    SELECT merchant_id, min(event_timestamp) AS cancel_ts
    FROM clean_subscription_events
    WHERE event_type = 'cancel'
    GROUP BY merchant_id
)
SELECT
    'fact_app_events' AS table_name,
    event_id AS row_id,
    merchant_id,
    event_timestamp AS event_time,
    cancel_ts
FROM numbered_app_events
LEFT JOIN cancels USING (merchant_id)
WHERE cancel_ts IS NULL OR event_timestamp IS NULL OR event_timestamp < cancel_ts
UNION ALL
SELECT 'fact_recovered_sales_daily', id, merchant_id, event_date::TIMESTAMP, cancel_ts
FROM fact_recovered_sales_daily
LEFT JOIN cancels USING (merchant_id)
WHERE cancel_ts IS NULL OR event_date < cancel_ts::DATE
