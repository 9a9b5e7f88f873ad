WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM orders
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM dated o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
)
SELECT category, order_day, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    sum(sum(amount)) OVER (PARTITION BY category ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE
        AS revenue_7d
FROM sold WHERE order_day IS NOT NULL GROUP BY category, order_day
