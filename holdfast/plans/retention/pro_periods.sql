-- Paid periods. Each cancel ends a stretch of the log, and a stretch with an upgrade is a period.
-- uses: clean_subscription_events
WITH stretches AS (
    SELECT
        *,
        event_type = 'upgrade_pro' AS is_upgrade,
        count(*) FILTER (event_type = 'cancel') OVER (
            PARTITION BY merchant_id ORDER BY event_timestamp, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS stretch
    FROM clean_subscription_events
    WHERE event_type IN ('upgrade_pro', 'cancel') AND event_timestamp IS NOT NULL
)
SELECT
    merchant_id,
    (row_number() OVER (PARTITION BY merchant_id ORDER BY stretch))::INT AS period_no,
    min(event_timestamp) AS start_ts,
    max(event_timestamp) FILTER (NOT is_upgrade) AS end_ts,
    first(coalesce(monthly_price, 29) ORDER BY event_timestamp, event_id) AS monthly_price
FROM stretches
GROUP BY merchant_id, stretch
HAVING bool_or(is_upgrade)
