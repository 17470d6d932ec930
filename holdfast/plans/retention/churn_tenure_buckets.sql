-- First cancels before, within and after days 60 to 90.
-- uses: clean_subscription_events
WITH tenures AS (
    SELECT
        min(event_timestamp)::DATE - install_date AS tenure,
        CASE WHEN tenure < 60 THEN 'before' WHEN tenure <= 90 THEN 'within' ELSE 'after' END
            || '_cliff' AS bucket
    FROM clean_subscription_events
    JOIN dim_merchants USING (merchant_id)
    WHERE event_type = 'cancel' AND event_timestamp IS NOT NULL
    GROUP BY merchant_id, install_date
)
SELECT bucket, count(tenure) AS n, n / (SELECT nullif(count(*), 0) FROM tenures) AS share
FROM (VALUES ('before_cliff'), ('within_cliff'), ('after_cliff')) AS buckets (bucket)
LEFT JOIN tenures USING (bucket)
GROUP BY bucket
