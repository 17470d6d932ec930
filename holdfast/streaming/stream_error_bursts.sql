-- Runs of errors and failed SMS that follow each other within 1,800 seconds.
-- uses: timed_app_events
WITH gaps AS (
    SELECT *, date_diff('second', lag(event_timestamp) OVER in_time, event_timestamp) AS gap
    FROM timed_app_events
    WHERE event_type IN ('integration_error', 'sms_failed')
    WINDOW in_time AS (PARTITION BY merchant_id ORDER BY event_timestamp)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 1800) OVER (PARTITION BY merchant_id ORDER BY event_timestamp)
            AS burst
    FROM gaps
)
SELECT
    merchant_id,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts,
    count(*) FILTER (event_type = 'integration_error') AS n_errors,
    count(*) FILTER (event_type = 'sms_failed') AS n_failed
FROM numbered
GROUP BY merchant_id, burst
