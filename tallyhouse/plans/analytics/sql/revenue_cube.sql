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
)
SELECT ['category_month', 'category', 'month', 'total'][grouping(category, order_month) + 1] AS grain,
    category, order_month, count(*) AS order_records, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, strftime(order_day, '%Y-%m') AS order_month FROM sold)
GROUP BY CUBE (category, order_month) HAVING count(*) > 0
