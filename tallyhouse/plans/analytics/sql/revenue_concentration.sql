WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
ranked AS (
    SELECT product_id, sum(amount) AS revenue, row_number() OVER best_first AS pos,
        sum(sum(amount)) OVER best_first AS running, sum(sum(amount)) OVER () AS total
    FROM sold GROUP BY product_id HAVING sum(amount) > 0 WINDOW best_first AS (ORDER BY sum(amount) DESC, min(seq))
)
SELECT product_id, pos, revenue::DOUBLE AS total_revenue, running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN running - revenue < 0.80 * total THEN 'A' WHEN running - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
