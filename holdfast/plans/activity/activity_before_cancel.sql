-- Events per type on each of the 60 days before first subscriptions ended.
-- uses: pro_periods, timed_app_events
WITH cells AS (
    SELECT
        range::INT AS days_before,
        unnest(['dashboard_view', 'sms_sent', 'sms_failed', 'integration_error']) AS event_type
    FROM range(1, 61)
), endings AS (
    SELECT merchant_id, install_date, end_ts::DATE AS end_date
    FROM pro_periods
    JOIN dim_merchants USING (merchant_id)
    WHERE period_no = 1
), observed AS (
    SELECT cells.*, merchant_id, end_date - days_before AS event_date
    FROM cells
    LEFT JOIN endings ON end_date - days_before >= install_date
)
SELECT
    days_before,
    event_type,
    count(DISTINCT merchant_id) AS n_observed,
    count(DISTINCT merchant_id) FILTER (event_timestamp IS NOT NULL) AS n_active,
    count(event_timestamp) AS n_events,
    n_events / nullif(n_observed, 0) AS events_per_merchant
FROM observed
LEFT JOIN timed_app_events USING (merchant_id, event_date, event_type)
GROUP BY days_before, event_type
