WITH customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returns AS (
    SELECT * FROM shop_returns WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returned AS (
    SELECT order_id, count(*) AS total, sum(refund) AS refunds FROM returns GROUP BY order_id
),
valued AS (
    SELECT o.*, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount, r.total, r.refunds
    FROM orders o LEFT JOIN products p ON p.id = o.product_id LEFT JOIN returned r ON r.order_id = o.id
),
favourites AS (
    SELECT customer_id, category FROM valued WHERE amount IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, min(seq)) = 1
)
SELECT c.id AS customer_id, count(v.id) AS order_count, count(v.total) AS returned_orders,
    coalesce(sum(amount), 0)::DOUBLE AS gross_spent, coalesce(sum(refunds), 0)::DOUBLE AS refunded,
    (coalesce(sum(amount), 0) - coalesce(sum(refunds), 0))::DOUBLE AS net_spent, f.category AS top_category
FROM customers c LEFT JOIN valued v ON v.customer_id = c.id LEFT JOIN favourites f ON f.customer_id = c.id
GROUP BY c.id, f.category
