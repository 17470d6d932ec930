-- Churn for every combination of country, channel and industry.
-- uses: training_cohort
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(country) = 0, 'country', NULL),
        if(grouping(acquisition_channel) = 0, 'acquisition_channel', NULL),
        if(grouping(industry) = 0, 'industry', NULL)
    ), ''), 'all') AS grouped_by,
    country,
    acquisition_channel,
    industry,
    count(*) AS n,
    sum(churn_by_90)::BIGINT AS n_churn,
    n_churn / n AS churn_rate,
    churn_rate / (SELECT nullif(avg(churn_by_90), 0) FROM training_cohort) AS lift
FROM training_cohort
GROUP BY CUBE (country, acquisition_channel, industry)
HAVING n > 0
