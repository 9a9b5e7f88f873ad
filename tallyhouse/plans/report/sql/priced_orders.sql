WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT o.seq, o.id AS order_id, o.customer_id, o.product_id, o.quantity, p.price::DOUBLE AS price,
    (o.quantity::DECIMAL(19, 0) * p.price)::DOUBLE AS amount
FROM shop_orders o JOIN products p ON p.id = o.product_id
