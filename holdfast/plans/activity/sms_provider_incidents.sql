-- Each provider's daily failure rate against that of its previous 28 days.
-- uses: timed_app_events
WITH daily AS (
    SELECT
        if(json_type(member) = 'VARCHAR', member ->> '$', NULL) AS provider,
        event_date,
        count(*) AS n_attempts,
        count(*) FILTER (event_type = 'sms_failed') AS n_failed,
        count(DISTINCT merchant_id) FILTER (event_type = 'sms_failed') AS n_merchants_hit
    FROM (SELECT *, try_cast(metadata AS JSON) -> '$.provider' AS member FROM timed_app_events)
    WHERE event_type IN ('sms_sent', 'sms_failed')
    GROUP BY ALL
)
SELECT
    today.*,
    today.n_failed / today.n_attempts AS fail_rate,
    sum(past.n_failed) / sum(past.n_attempts) AS baseline_rate,
    coalesce(
        today.n_attempts >= 20
            AND today.n_failed * sum(past.n_attempts) > 2 * sum(past.n_failed) * today.n_attempts,
        false
    ) AS incident
FROM daily AS today
LEFT JOIN daily AS past
    ON past.provider IS NOT DISTINCT FROM today.provider
    AND today.event_date - past.event_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4, 5
