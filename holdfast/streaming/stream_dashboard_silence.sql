-- The views that are followed by at least 14 days without another.
-- uses: timed_app_events
SELECT
    merchant_id,
    event_timestamp AS last_view_ts,
    lead(event_timestamp) OVER (PARTITION BY merchant_id ORDER BY event_timestamp) AS next_view_ts,
    date_diff('second', last_view_ts, coalesce(next_view_ts, latest)) // 86400 AS silent_days
FROM (SELECT *, max(event_timestamp) OVER () AS latest FROM timed_app_events)
WHERE event_type = 'dashboard_view'
QUALIFY silent_days >= 14
