WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
)
SELECT product_id::VARCHAR AS product_id, product_name, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS total_revenue, min(seq) AS first_seq
FROM sold GROUP BY 1, 2
