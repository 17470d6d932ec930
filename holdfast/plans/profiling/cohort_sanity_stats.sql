-- The cohort's size, means by label and exact quantiles.
-- uses: cohort_values
SELECT 'count' AS statistic, 'merchant_id' AS feature, count(DISTINCT merchant_id)::DOUBLE AS value
FROM cohort_values
UNION ALL
SELECT 'mean_label_' || churn_by_90, feature, avg(value)
FROM cohort_values
WHERE feature IN ('sms_fail_rate_30d', 'roi_ratio_30d', 'integration_errors_30d')
GROUP BY churn_by_90, feature
UNION ALL
SELECT unnest(['p10', 'p50', 'p90']), feature, unnest(quantile_cont(value, [0.1, 0.5, 0.9]))
FROM cohort_values
WHERE feature IN ('sms_fail_rate_30d', 'roi_ratio_30d')
GROUP BY feature
