-- The numeric features with nulls filled by their training median.
-- uses: dated_cohort
SELECT
    merchant_id,
    is_training,
    coalesce(
        COLUMNS('_30d$|^days_since'),
        median(if(is_training, COLUMNS('_30d$|^days_since'), NULL)) OVER (),
        0
    )::DOUBLE
FROM dated_cohort
