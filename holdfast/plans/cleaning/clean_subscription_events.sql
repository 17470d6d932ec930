-- The billing log with UTC times, canonical types and plan tiers.
-- uses: read_times
WITH folded AS (
    SELECT
        *,
        translate(event_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind,
        translate(plan_code_raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS code
    FROM fact_subscription_events
    JOIN read_times ON text = event_timestamp
)
SELECT
    event_id,
    merchant_id,
    moment AS event_timestamp,
    kind AS event_type_raw,
    CASE
        WHEN contains(kind, 'cancel') THEN 'cancel'
        WHEN contains(kind, 'trial') THEN 'trial_start'
        WHEN regexp_matches(kind, 'upgrade|subscription.start', 's') THEN 'upgrade_pro'
        ELSE kind
    END AS event_type,
    monthly_price,
    plan_code_raw,
    CASE WHEN contains(code, 'pro') THEN 'pro' WHEN contains(code, 'free') THEN 'free' END
        AS plan_tier
FROM folded
