WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM dated o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
buyers AS (
    SELECT customer_id, DATE '2025-06-30' - max(order_day) AS recency_days, count(DISTINCT order_day) AS order_days,
        sum(amount) AS spent
    FROM sold WHERE customer_id IS NOT NULL AND order_day <= DATE '2025-06-30' GROUP BY customer_id
)
SELECT customer_id, recency_days, order_days, spent::DOUBLE AS total_spent,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS m_score
FROM buyers
