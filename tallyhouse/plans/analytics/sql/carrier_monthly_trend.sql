WITH orders AS (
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
months AS (
    SELECT carrier, date_trunc('month', order_day) AS starts, count(*) AS total,
        count(*) FILTER (delivered) AS on_time, count(*) FILTER (delivered AND is_late) AS delivered_late,
        count(*) FILTER (NOT delivered AND is_late) AS delayed
    FROM marked s LEFT JOIN dated o ON o.id = s.order_id GROUP BY 1, 2
)
SELECT a.carrier, strftime(a.starts, '%Y-%m') AS order_month, a.total, a.on_time, a.delivered_late, a.delayed,
    a.on_time / a.total AS on_time_rate, b.on_time / b.total AS previous_rate
FROM months a LEFT JOIN months b ON b.carrier IS NOT DISTINCT FROM a.carrier AND b.starts + INTERVAL 1 MONTH = a.starts
