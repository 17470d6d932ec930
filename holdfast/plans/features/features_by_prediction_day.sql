-- Each merchant's features at five prediction days. An age is the time until the assessment.
-- uses: clean_subscription_events, clean_app_events
WITH assessments AS (
    SELECT
        *,
        (install_date + prediction_day)::TIMESTAMP AS prediction_ts,
        (install_date + 90)::TIMESTAMP AS label_ts
    FROM (SELECT *, unnest([15, 30, 45, 60, 75]) AS prediction_day FROM dim_merchants)
), facts AS (
    SELECT merchant_id, event_timestamp AS moment, 'billing ' || event_type AS kind, NULL AS amount
    FROM clean_subscription_events
    UNION ALL
    SELECT merchant_id, event_timestamp, 'app ' || event_type, NULL FROM clean_app_events
    UNION ALL
    SELECT merchant_id, event_date, 'sale', recovered_sales_nzd FROM fact_recovered_sales_daily
), aged AS (
    SELECT
        *,
        date_diff('second', moment, prediction_ts) / 86400 AS age,
        age BETWEEN 0 AND 30 AS recent
    FROM assessments
    LEFT JOIN facts USING (merchant_id)
)
SELECT
    prediction_day,
    merchant_id,
    install_date,
    prediction_ts,
    label_ts,
    country,
    acquisition_channel,
    industry,
    (count(*) FILTER (kind = 'billing upgrade_pro' AND age >= 0) > 0)::INT AS is_pro_by_pred,
    count(*) FILTER (recent AND kind = 'app dashboard_view') AS dashboard_views_30d,
    count(*) FILTER (recent AND kind = 'app sms_sent') AS sms_sent_30d,
    count(*) FILTER (recent AND kind = 'app sms_failed') AS sms_failed_30d,
    count(*) FILTER (recent AND kind = 'app integration_error') AS integration_errors_30d,
    coalesce(sms_failed_30d / nullif(sms_sent_30d, 0), 0) AS sms_fail_rate_30d,
    floor(min(age) FILTER (kind = 'app dashboard_view' AND age >= 0))::BIGINT
        AS days_since_last_dashboard,
    coalesce(sum(amount) FILTER (recent), 0) AS recovered_sales_30d,
    if(is_pro_by_pred = 1, recovered_sales_30d / 29, NULL) AS roi_ratio_30d,
    (count(*) FILTER (kind = 'billing cancel' AND moment <= label_ts) > 0)::INT AS churn_by_90
FROM aged
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
