WITH orders AS (
    SELECT *, min(seq) OVER (PARTITION BY id) AS first_seq FROM shop_orders
    WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)),
shipments AS (FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)),
queues AS (
    SELECT o.id AS order_id, product_id, quantity, row_number() OVER queue AS queue_pos,
        least(quantity, greatest(0, coalesce(stock, 0) - sum(quantity) OVER queue + quantity))::BIGINT AS allocated
    FROM orders o JOIN products p ON p.id = o.product_id
    WHERE quantity > 0 AND NOT EXISTS (FROM shipments s WHERE s.order_id = o.id)
    WINDOW queue AS (PARTITION BY product_id ORDER BY first_seq)
)
SELECT *, quantity - allocated AS backordered FROM queues
