WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
shipments AS (
    SELECT * FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM orders
),
marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'delivered' AS delivered,
        CASE
            WHEN late IS NULL THEN false
            WHEN mark IS NULL THEN true
            WHEN json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN mark::DOUBLE <> 0
            ELSE mark::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
        END AS is_late
    FROM (SELECT *, json(if(json_valid(late), late, NULL)) AS mark FROM shipments)
),
shipped AS (
    SELECT order_id, count(*) AS total, count(*) FILTER (delivered) AS on_time,
        count(*) FILTER (NOT delivered AND is_late) AS delayed
    FROM marked GROUP BY order_id
)
SELECT p.category,
    CASE WHEN s.total IS NULL THEN 'unshipped' WHEN s.delayed > 0 THEN 'delayed' ELSE 'undelivered' END
        AS backlog_state,
    CASE
        WHEN DATE '2025-06-30' - order_day BETWEEN 0 AND 7 THEN '0-7'
        WHEN DATE '2025-06-30' - order_day BETWEEN 8 AND 30 THEN '8-30'
        WHEN DATE '2025-06-30' - order_day >= 31 THEN '31+'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS order_count, coalesce(sum(o.quantity::DECIMAL(19, 0) * p.price), 0)::DOUBLE AS amount
FROM dated o LEFT JOIN shipped s ON s.order_id = o.id LEFT JOIN products p ON p.id = o.product_id
WHERE s.total IS NULL OR s.on_time < s.total GROUP BY 1, 2, 3
