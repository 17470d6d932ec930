-- The value counts of both cleaned logs.
-- uses: clean_subscription_events, clean_app_events
WITH logs AS (
    SELECT 'v_sub_events_clean' AS view_name, plan_tier, event_type FROM clean_subscription_events
    UNION ALL
    SELECT 'v_app_events_clean', NULL, event_type FROM clean_app_events
)
SELECT *, count(*) AS n, rank() OVER (PARTITION BY view_name ORDER BY count(*) DESC) AS position
FROM logs
GROUP BY view_name, plan_tier, event_type
