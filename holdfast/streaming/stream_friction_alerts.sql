-- The seven-day windows with mostly failing SMS or repeated errors.
-- uses: timed_app_events
SELECT
    merchant_id,
    window_start,
    count(*) FILTER (event_type IN ('sms_sent', 'sms_failed')) AS n_attempts,
    count(*) FILTER (event_type = 'sms_failed') AS n_failed,
    count(*) FILTER (event_type = 'integration_error') AS n_errors,
    n_attempts >= 5 AND 2 * n_failed >= n_attempts AS sms_alert,
    n_errors >= 5 AS error_alert
FROM (SELECT *, event_date - unnest(range(7))::INT AS window_start FROM timed_app_events)
GROUP BY merchant_id, window_start
HAVING sms_alert OR error_alert
