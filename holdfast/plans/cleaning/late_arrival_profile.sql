-- Deliveries per band of delay.
-- uses: read_times
WITH deliveries AS (
    SELECT 'staged_app_events' AS table_name, delivery_id, received_at, merchant_id, event_timestamp
    FROM staged_app_events
    UNION
    SELECT 'staged_subscription_events', delivery_id, received_at, merchant_id, event_timestamp
    FROM staged_subscription_events
), lags AS (
    SELECT
        table_name,
        (epoch_us(received_at) - epoch_us(moment)) / 3600e6 AS lag_hours,
        moment <= install_date + 45 AND received_at > install_date + 45 AS missed
    FROM deliveries
    LEFT JOIN read_times ON text = event_timestamp
    LEFT JOIN dim_merchants USING (merchant_id)
)
SELECT
    table_name,
    CASE
        WHEN lag_hours IS NULL THEN 'unreadable'
        WHEN lag_hours < 0 THEN 'early'
        WHEN lag_hours < 1 THEN 'under_1h'
        WHEN lag_hours < 24 THEN 'under_1d'
        WHEN lag_hours < 168 THEN 'under_7d'
        ELSE 'later'
    END AS band,
    count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
    count(*) FILTER (missed) AS n_missed_cutoff
FROM lags
GROUP BY table_name, band
