-- Every distinct event time text of the stored and staged logs, with the UTC second it stands for.
WITH texts AS (
    SELECT event_timestamp AS text FROM fact_subscription_events
    UNION SELECT event_timestamp FROM fact_app_events
    UNION SELECT event_timestamp FROM staged_subscription_events
    UNION SELECT event_timestamp FROM staged_app_events
), pieces AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['ymd', 'hh', 'mm', 'ss', 'zone_sign', 'zone_hh', 'zone_mm']
    ))
    FROM texts
)
SELECT
    text,
    CASE WHEN ymd >= '0001' AND hh < '24' AND zone_hh < '15' AND greatest(mm, ss, zone_mm) < '60'
    THEN try_cast(ymd AS DATE)
        + to_seconds(3600 * ('0' || hh)::INT + 60 * ('0' || mm)::INT + ('0' || ss)::INT)
        - to_minutes(60 * (zone_sign || '0' || zone_hh)::INT + (zone_sign || '0' || zone_mm)::INT)
    END AS moment
FROM pieces
