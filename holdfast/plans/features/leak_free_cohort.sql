-- Whether each cohort label is fit to learn from, and the sales that were known in time.
-- uses: merchant_health_features
SELECT
    merchant_id,
    CASE
        WHEN EXISTS (
            FROM clean_subscription_events AS billing
            WHERE billing.merchant_id = cohort.merchant_id
                AND event_type = 'cancel' AND event_timestamp <= prediction_ts
        ) THEN 'cancelled_before_prediction'
        WHEN label_ts >= '2025-02-01' THEN 'label_unfinished'
        ELSE 'usable'
    END AS status,
    sum(if(prediction_ts::DATE - event_date BETWEEN 1 AND 30, recovered_sales_nzd, 0))
        AS safe_sales_30d,
    sum(if(event_date = prediction_ts::DATE, recovered_sales_nzd, 0)) AS leaked_sales,
    safe_sales_30d / 29 AS safe_roi_30d,
    churn_by_90
FROM merchant_health_features AS cohort
LEFT JOIN fact_recovered_sales_daily USING (merchant_id)
WHERE is_pro_by_pred = 1
GROUP BY merchant_id, prediction_ts, label_ts, churn_by_90
