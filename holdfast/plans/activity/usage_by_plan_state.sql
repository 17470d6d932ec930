-- Usage per month and the subscription state in force at each event.
-- uses: clean_subscription_events, timed_app_events
WITH changes AS (
    SELECT merchant_id, event_timestamp, arg_max(event_type, event_id) AS cause
    FROM clean_subscription_events
    WHERE event_type IN ('trial_start', 'upgrade_pro', 'cancel') AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start,
    CASE cause
        WHEN 'trial_start' THEN 'trial'
        WHEN 'upgrade_pro' THEN 'pro'
        WHEN 'cancel' THEN 'cancelled'
        ELSE 'none'
    END AS plan_state,
    event_type,
    count(*) AS n,
    count(DISTINCT merchant_id) AS n_merchants
FROM timed_app_events
ASOF LEFT JOIN changes USING (merchant_id, event_timestamp)
GROUP BY ALL
