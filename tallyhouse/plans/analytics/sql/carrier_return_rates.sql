WITH shipments AS (
    SELECT * FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returns AS (
    SELECT * FROM shop_returns WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returned AS (
    SELECT order_id, count(*) AS total, sum(refund) AS refunds FROM returns GROUP BY order_id
),
handled AS (
    SELECT order_id, carrier, count(*) OVER (PARTITION BY order_id) AS carriers
    FROM shipments WHERE order_id IS NOT NULL GROUP BY order_id, carrier
)
SELECT carrier, count(*) AS order_count, count(total) AS returned_orders, count(total) / count(*) AS return_rate,
    coalesce(sum(refunds::DOUBLE / carriers), 0) AS refund_share
FROM handled LEFT JOIN returned USING (order_id) GROUP BY carrier
