-- The categories with nulls filled by their most frequent training value.
-- uses: dated_cohort
WITH modes AS (
    SELECT DISTINCT ON (category) category, value
    FROM (FROM dated_cohort WHERE is_training)
    UNPIVOT (value FOR category IN (country, acquisition_channel, industry))
    GROUP BY category, value
    ORDER BY count(*) DESC, value
)
SELECT
    merchant_id,
    is_training,
    coalesce(country, (SELECT value FROM modes WHERE category = 'country')) AS country,
    coalesce(acquisition_channel, (SELECT value FROM modes WHERE category = 'acquisition_channel'))
        AS acquisition_channel,
    coalesce(industry, (SELECT value FROM modes WHERE category = 'industry')) AS industry
FROM dated_cohort
