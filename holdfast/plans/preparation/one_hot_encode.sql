-- One row per Pro merchant and indicator.
-- uses: dated_cohort
WITH held AS (
    SELECT merchant_id, is_training, category, coalesce(text, 'None') AS own
    FROM dated_cohort
    UNPIVOT INCLUDE NULLS (text FOR category IN (country, acquisition_channel, industry))
), indicators AS (
    SELECT
        category,
        own AS seen,
        row_number() OVER (
            ORDER BY list_position(['country', 'acquisition_channel', 'industry'], category), own
        ) - 1 AS slot
    FROM held
    WHERE is_training
    GROUP BY category, own
)
SELECT
    merchant_id,
    category || '_' || seen AS feature,
    slot::INT AS position,
    (own = seen)::INT AS value
FROM held
JOIN indicators USING (category)
