-- What cleaning does to each raw spelling.
-- uses: clean_subscription_events, numbered_app_events
SELECT
    'fact_app_events' AS table_name,
    raw_type,
    event_type,
    event_type IN ('dashboard_view', 'sms_failed', 'sms_sent', 'integration_error') AS recognised,
    count(*) AS n_rows,
    count(*) - count(event_timestamp) AS n_bad_time,
    count(*) FILTER (copy_no > 1) AS n_dropped
FROM numbered_app_events
GROUP BY ALL
UNION ALL
SELECT
    'fact_subscription_events',
    raw.event_type,
    clean.event_type,
    clean.event_type IN ('cancel', 'trial_start', 'upgrade_pro'),
    count(*),
    count(*) - count(clean.event_timestamp),
    0
FROM fact_subscription_events AS raw
JOIN clean_subscription_events AS clean USING (event_id)
GROUP BY ALL
