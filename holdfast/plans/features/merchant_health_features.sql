-- The feature table, as of day 45.
-- uses: features_by_prediction_day
SELECT * EXCLUDE (prediction_day) FROM features_by_prediction_day WHERE prediction_day = 45
