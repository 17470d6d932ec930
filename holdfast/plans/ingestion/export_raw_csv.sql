-- The stored rows as a CSV file gives them back: unchanged, except that empty text is null.
-- uses: stored_records
SELECT * REPLACE (
    nullif(country, '') AS country,
    nullif(acquisition_channel, '') AS acquisition_channel,
    nullif(industry, '') AS industry,
    nullif(event_timestamp, '') AS event_timestamp,
    nullif(event_type, '') AS event_type,
    nullif(plan_code_raw, '') AS plan_code_raw,
    nullif(metadata, '') AS metadata
)
FROM stored_records
