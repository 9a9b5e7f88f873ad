WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, min(seq)) AS pos,
    product_id, product_name, sum(amount)::DOUBLE AS total_revenue,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY category), 0)::DOUBLE AS category_share
FROM sold GROUP BY category, product_id, product_name QUALIFY pos <= 5
