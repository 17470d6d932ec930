-- Each merchant's latest subscription state, with its first upgrade and first cancel.
-- uses: clean_subscription_events
SELECT
    merchant_id,
    CASE event_type WHEN 'trial_start' THEN 'trial' WHEN 'cancel' THEN 'cancelled' ELSE 'pro' END
        AS plan_state,
    event_timestamp AS state_ts,
    plan_tier,
    monthly_price,
    min(event_timestamp) FILTER (event_type = 'upgrade_pro') OVER merchant AS first_upgrade_ts,
    min(event_timestamp) FILTER (event_type = 'cancel') OVER merchant AS first_cancel_ts
FROM clean_subscription_events
WHERE event_type IN ('trial_start', 'upgrade_pro', 'cancel') AND event_timestamp IS NOT NULL
WINDOW merchant AS (PARTITION BY merchant_id)
QUALIFY row_number() OVER (merchant ORDER BY event_timestamp DESC, event_id DESC) = 1
