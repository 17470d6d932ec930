-- The causes of each month's failed SMS and integration errors.
-- uses: timed_app_events
WITH trouble AS (
    SELECT
        *,
        try_cast(metadata AS JSON) -> if(event_type = 'sms_failed', '$.reason', '$.error') AS member
    FROM timed_app_events
    WHERE event_type IN ('sms_failed', 'integration_error')
)
SELECT
    month_start,
    event_type,
    if(json_type(member) = 'VARCHAR', member ->> '$', NULL) AS cause,
    count(*) AS n,
    count(DISTINCT merchant_id) AS n_merchants,
    n / sum(n) OVER (PARTITION BY month_start, event_type) AS share,
    rank() OVER (PARTITION BY month_start, event_type ORDER BY n DESC) AS position
FROM trouble
GROUP BY month_start, event_type, cause
