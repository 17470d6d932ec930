-- Each delivered app event with its fate.
-- uses: append_staged_rows
SELECT DISTINCT delivery_id, status, event_id, merchant_id, event_timestamp, event_type, metadata
FROM staged_app_events
JOIN append_staged_rows USING (delivery_id)
WHERE table_name = 'fact_app_events'
