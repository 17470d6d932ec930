-- Pearson's coefficient for every two of the numeric features and the label.
-- uses: cohort_values
WITH names AS (
    SELECT unnest([
        'churn_by_90', 'dashboard_views_30d', 'days_since_last_dashboard', 'integration_errors_30d',
        'recovered_sales_30d', 'roi_ratio_30d', 'sms_fail_rate_30d', 'sms_failed_30d',
        'sms_sent_30d'
    ]) AS name
), known AS (
    SELECT merchant_id, feature, value FROM cohort_values WHERE value IS NOT NULL
    UNION
    SELECT merchant_id, 'churn_by_90', churn_by_90 FROM cohort_values
), measured AS (
    SELECT
        a.feature AS name_a,
        b.feature AS name_b,
        count(*) AS n_both,
        if(
            count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1,
            round(corr(a.value, b.value), 8),
            NULL
        ) AS correlation
    FROM known AS a
    JOIN known AS b USING (merchant_id)
    GROUP BY name_a, name_b
)
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(n_both, 0) AS n, correlation
FROM names AS a
JOIN names AS b ON a.name < b.name
LEFT JOIN measured ON name_a = a.name AND name_b = b.name
