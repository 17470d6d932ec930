-- Sent SMS, failed SMS and errors per hour and country.
-- uses: timed_app_events
SELECT
    date_trunc('hour', event_timestamp) AS hour_start,
    country,
    count(*) FILTER (event_type = 'sms_sent') AS n_sent,
    count(*) FILTER (event_type = 'sms_failed') AS n_failed,
    count(*) FILTER (event_type = 'integration_error') AS n_errors,
    n_failed / nullif(n_sent + n_failed, 0) AS fail_rate
FROM timed_app_events
LEFT JOIN dim_merchants USING (merchant_id)
WHERE event_type IN ('sms_sent', 'sms_failed', 'integration_error')
GROUP BY hour_start, country
