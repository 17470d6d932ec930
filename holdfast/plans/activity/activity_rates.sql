-- SMS attempts, failures per attempt and errors per day over each merchant's first 90 days.
-- uses: timed_app_events
SELECT
    merchants.merchant_id,
    count(*) FILTER (event_type IN ('sms_sent', 'sms_failed')) AS sms_attempts,
    count(*) FILTER (event_type = 'sms_failed') / greatest(sms_attempts, 1) AS fail_rate,
    count(*) FILTER (event_type = 'integration_error') / 90 AS integration_error_rate
FROM dim_merchants AS merchants
LEFT JOIN timed_app_events AS events
    ON events.merchant_id = merchants.merchant_id AND event_date - install_date BETWEEN 0 AND 89
GROUP BY merchants.merchant_id
