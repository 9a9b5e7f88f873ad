WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT o.product_id, sum(o.quantity)::BIGINT AS units, p.id IS NOT NULL AS in_catalog, p.price::DOUBLE AS price,
    sum(o.quantity::DECIMAL(19, 0) * p.price)::DOUBLE AS total_revenue
FROM shop_orders o LEFT JOIN products p ON p.id = o.product_id
WHERE o.product_id IS NOT NULL AND o.quantity IS NOT NULL GROUP BY o.product_id, p.id, p.price
