-- The cleaned activity log with the id of each surviving event.
-- uses: numbered_app_events
SELECT merchant_id, event_timestamp, event_type, event_id, metadata
FROM numbered_app_events
WHERE copy_no = 1
