-- Each merchant's SMS failure rate in the hour after an integration error, and at other times.
-- uses: timed_app_events
WITH attempts AS (
    SELECT
        sms.merchant_id,
        sms.event_type = 'sms_failed' AS failed,
        coalesce(date_diff('second', errors.event_timestamp, sms.event_timestamp) <= 3600, false)
            AS exposed
    FROM (FROM timed_app_events WHERE event_type IN ('sms_sent', 'sms_failed')) AS sms
    ASOF LEFT JOIN (FROM timed_app_events WHERE event_type = 'integration_error') AS errors
        ON sms.merchant_id = errors.merchant_id AND sms.event_timestamp >= errors.event_timestamp
)
SELECT
    merchant_id,
    count(*) FILTER (exposed) AS exposed_attempts,
    count(*) FILTER (exposed AND failed) AS exposed_failures,
    count(*) FILTER (NOT exposed) AS other_attempts,
    count(*) FILTER (NOT exposed AND failed) AS other_failures,
    exposed_failures / nullif(exposed_attempts, 0) AS exposed_fail_rate,
    other_failures / nullif(other_attempts, 0) AS other_fail_rate
FROM attempts
GROUP BY merchant_id
