-- Each Pro merchant's filled numeric features followed by its indicators.
-- uses: impute_median, one_hot_encode
WITH numbers AS (
    SELECT merchant_id, [*COLUMNS('_30d$|^days_since')] AS filled FROM impute_median
), flags AS (
    SELECT merchant_id, list(value::DOUBLE ORDER BY position) AS indicators
    FROM one_hot_encode
    GROUP BY merchant_id
)
SELECT merchant_id, is_training, list_concat(filled, indicators) AS features, churn_by_90
FROM dated_cohort
JOIN numbers USING (merchant_id)
LEFT JOIN flags USING (merchant_id)
