-- Cleaned events per merchant, month and type.
-- uses: clean_app_events
SELECT
    merchant_id,
    date_trunc('month', event_timestamp)::DATE AS usage_month,
    event_type,
    count(*) AS n
FROM clean_app_events
GROUP BY ALL
