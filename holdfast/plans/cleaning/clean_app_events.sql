-- The activity log with UTC times, canonical types and no repeats.
-- uses: numbered_app_events
SELECT merchant_id, event_timestamp, event_type, metadata
FROM numbered_app_events
WHERE copy_no = 1
