-- Every raw app event with its cleaned time and type. The original of each real event is copy 1.
-- uses: read_times
WITH folded AS (
    SELECT
        *,
        translate(event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind,
        CASE
            WHEN contains(kind, 'dashboard') THEN 'dashboard_view'
            WHEN regexp_matches(kind, 'sms.failed|smsfail', 's') THEN 'sms_failed'
            WHEN regexp_matches(kind, 'sms.sent|smssent', 's') THEN 'sms_sent'
            WHEN contains(kind, 'integration') THEN 'integration_error'
            ELSE kind
        END AS canonical
    FROM fact_app_events
    JOIN read_times ON text = event_timestamp
)
SELECT
    event_id,
    merchant_id,
    moment AS event_timestamp,
    canonical AS event_type,
    folded.event_type AS raw_type,
    metadata,
    rank() OVER (PARTITION BY merchant_id, moment, canonical ORDER BY event_id) AS copy_no
FROM folded
