WITH customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
counted AS (
    SELECT s.*, c.name AS customer_name FROM sold s JOIN customers c ON c.id = s.customer_id
)
SELECT customer_id, customer_name, sum(amount)::DOUBLE AS total_spent, count(*) AS order_records,
    row_number() OVER (ORDER BY sum(amount) DESC, min(seq)) AS pos
FROM counted GROUP BY customer_id, customer_name
