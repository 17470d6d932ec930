-- The cleaned app events that have a time, with its date and month.
-- uses: clean_app_events
SELECT
    *,
    event_timestamp::DATE AS event_date,
    date_trunc('month', event_timestamp)::DATE AS month_start
FROM clean_app_events
WHERE event_timestamp IS NOT NULL
