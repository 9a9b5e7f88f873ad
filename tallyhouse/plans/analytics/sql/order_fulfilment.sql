WITH customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
shipments AS (
    SELECT * FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returns AS (
    SELECT * FROM shop_returns WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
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
),
returned AS (
    SELECT order_id, count(*) AS total, sum(refund) AS refunds FROM returns GROUP BY order_id
)
SELECT o.id AS order_id, c.name AS customer_name, (o.quantity::DECIMAL(19, 0) * p.price)::DOUBLE AS amount,
    coalesce(s.total, 0) AS shipment_count, coalesce(s.on_time, 0) AS on_time, coalesce(s.delayed, 0) AS delayed,
    coalesce(r.total, 0) AS return_count, coalesce(r.refunds, 0)::DOUBLE AS refunded,
    (o.quantity::DECIMAL(19, 0) * p.price - coalesce(r.refunds, 0))::DOUBLE AS net_amount
FROM orders o
LEFT JOIN customers c ON c.id = o.customer_id LEFT JOIN products p ON p.id = o.product_id
LEFT JOIN shipped s ON s.order_id = o.id LEFT JOIN returned r ON r.order_id = o.id
