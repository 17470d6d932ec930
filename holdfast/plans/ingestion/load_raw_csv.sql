-- The status of each raw CSV line, and the values of those that are loaded.
WITH layouts (table_name, header, types, n_required, last_default) AS (
    VALUES
        (
            'dim_merchants',
            'merchant_id,install_date,country,acquisition_channel,industry,is_active',
            ['bigint', 'date', 'text', 'text', 'text', 'int'], 2, '1'
        ), (
            'fact_subscription_events',
            'event_id,merchant_id,event_timestamp,event_type,monthly_price,plan_code_raw',
            ['bigint', 'bigint', 'text', 'text', 'double', 'text'], 4, NULL
        ), (
            'fact_app_events',
            'event_id,merchant_id,event_timestamp,event_type,metadata',
            ['bigint', 'bigint', 'text', 'text', 'text'], 4, NULL
        ), (
            'fact_recovered_sales_daily',
            'id,merchant_id,event_date,recovered_sales_nzd',
            ['bigint', 'bigint', 'date', 'double'], 4, '0'
        )
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS pieces
    FROM raw_csv_lines
    LEFT JOIN layouts USING (table_name)
), unquoted AS (
    SELECT *, [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS given
    FROM split
), completed AS (
    SELECT
        *,
        if(len(given) = len(types) - 1 AND last_default IS NOT NULL, given || [last_default], given)
            AS fields
    FROM unquoted
), screened AS (
    SELECT
        *,
        try_cast(fields[1] AS BIGINT) AS own_key,
        try_cast(fields[if(table_name = 'dim_merchants', 1, 2)] AS BIGINT) AS merchant,
        CASE
            WHEN line = header THEN 'header'
            WHEN header IS NULL OR array_to_string(pieces, ',') != line OR len(fields) != len(types)
                OR list_contains(list_transform(fields, lambda f, i: f IS NULL OR CASE types[i]
                    WHEN 'bigint' THEN f SIMILAR TO '-?\d+' AND try_cast(f AS BIGINT) IS NOT NULL
                    WHEN 'int' THEN f SIMILAR TO '-?\d+' AND try_cast(f AS INT) IS NOT NULL
                    WHEN 'double'
                        THEN f SIMILAR TO '-?(\d+\.?\d*|\.\d+)' AND isfinite(try_cast(f AS DOUBLE))
                    WHEN 'date'
                        THEN f SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(f AS DATE) IS NOT NULL
                END), false) THEN 'malformed'
            WHEN list_count(fields[:n_required]) < n_required THEN 'missing_value'
        END AS fault
    FROM completed
), judged AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN line_id > min(line_id) OVER (PARTITION BY table_name, own_key, fault)
                THEN 'duplicate_key'
            WHEN merchant NOT IN (
                SELECT merchant FROM screened WHERE table_name = 'dim_merchants' AND fault IS NULL
            ) THEN 'unknown_merchant'
            ELSE 'loaded'
        END AS status
    FROM screened
), loaded AS (
    SELECT line_id, own_key AS row_id, map(string_split(header, ','), fields) AS field
    FROM judged
    WHERE status = 'loaded'
)
SELECT
    line_id,
    table_name,
    status,
    row_id,
    field['merchant_id']::BIGINT AS merchant_id,
    field['install_date']::DATE AS install_date,
    field['country'] AS country,
    field['acquisition_channel'] AS acquisition_channel,
    field['industry'] AS industry,
    field['is_active']::INT AS is_active,
    field['event_timestamp'] AS event_timestamp,
    field['event_type'] AS event_type,
    field['monthly_price']::DOUBLE AS monthly_price,
    field['plan_code_raw'] AS plan_code_raw,
    field['metadata'] AS metadata,
    field['event_date']::DATE AS event_date,
    field['recovered_sales_nzd']::DOUBLE AS recovered_sales_nzd
FROM judged
LEFT JOIN loaded USING (line_id)
