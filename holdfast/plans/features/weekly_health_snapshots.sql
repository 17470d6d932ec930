-- Each paying merchant's trailing health at the start of each Monday.
-- uses: pro_periods, clean_app_events
WITH paid_days AS (
    SELECT *, unnest(range(start_ts::DATE, DATE '2025-02-01', INTERVAL 1 DAY)) AS taken
    FROM pro_periods
), mondays AS (
    FROM paid_days WHERE isodow(taken) = 1 AND taken >= start_ts AND coalesce(taken < end_ts, true)
), facts AS (
    SELECT merchant_id, event_timestamp AS moment, event_type, NULL AS amount FROM clean_app_events
    UNION ALL
    SELECT merchant_id, event_date, NULL, recovered_sales_nzd FROM fact_recovered_sales_daily
), aged AS (
    SELECT *, date_diff('second', moment, taken) / 86400 AS age, age BETWEEN 0 AND 30 AS recent
    FROM mondays
    LEFT JOIN facts USING (merchant_id)
)
SELECT
    merchant_id,
    taken::DATE AS snapshot_date,
    (snapshot_date - start_ts::DATE)::INT AS tenure_days,
    count(*) FILTER (recent AND event_type = 'dashboard_view') AS dashboard_views_30d,
    count(*) FILTER (recent AND event_type = 'sms_sent') AS sms_sent_30d,
    count(*) FILTER (recent AND event_type = 'sms_failed') AS sms_failed_30d,
    count(*) FILTER (recent AND event_type = 'integration_error') AS integration_errors_30d,
    coalesce(sms_failed_30d / nullif(sms_sent_30d, 0), 0) AS sms_fail_rate_30d,
    floor(min(age) FILTER (event_type = 'dashboard_view' AND age >= 0))::BIGINT
        AS days_since_last_dashboard,
    coalesce(sum(amount) FILTER (age BETWEEN 1 AND 30), 0) AS recovered_sales_30d,
    recovered_sales_30d / 29 AS roi_ratio_30d,
    CASE WHEN snapshot_date + 30 < '2025-02-01' THEN if(end_ts <= snapshot_date + 30, 1, 0) END
        AS cancels_in_30d
FROM aged
GROUP BY merchant_id, taken, start_ts, end_ts
