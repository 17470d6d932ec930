-- Each cancel with the trouble of the 14 days before it.
-- uses: clean_subscription_events, timed_app_events
SELECT
    cancels.event_id,
    cancels.merchant_id,
    cancels.event_timestamp AS cancel_ts,
    count(*) FILTER (trouble.event_type = 'integration_error') AS n_errors,
    count(*) FILTER (trouble.event_type = 'sms_failed') AS n_failed,
    max(trouble.event_timestamp) AS last_trouble_ts
FROM clean_subscription_events AS cancels
LEFT JOIN (FROM timed_app_events WHERE event_type IN ('integration_error', 'sms_failed')) AS trouble
    ON trouble.merchant_id = cancels.merchant_id
    AND trouble.event_timestamp >= cancels.event_timestamp - INTERVAL 14 DAY
    AND trouble.event_timestamp < cancels.event_timestamp
WHERE cancels.event_type = 'cancel' AND cancels.event_timestamp IS NOT NULL
GROUP BY ALL
