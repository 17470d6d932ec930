-- The merchant table after each merchant's latest complete version has been applied.
WITH latest AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM staged_merchants
    WHERE merchant_id IS NOT NULL AND install_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id ORDER BY received_at DESC, delivery_id DESC
    ) = 1
), changed AS (
    FROM latest EXCEPT FROM dim_merchants
)
SELECT
    *,
    if(merchant_id IN (SELECT merchant_id FROM dim_merchants), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_merchants ANTI JOIN changed USING (merchant_id)
