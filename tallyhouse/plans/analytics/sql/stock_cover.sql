WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM orders
)
SELECT p.id AS product_id, p.stock,
    coalesce(sum(quantity) FILTER (order_day >= DATE '2025-06-03'), 0)::BIGINT AS units_28d,
    max(order_day) AS last_sold, if(p.stock < 0, 0, p.stock) * 28 / nullif(units_28d, 0) AS days_of_cover
FROM products p LEFT JOIN dated o ON o.product_id = p.id AND quantity > 0 AND order_day <= DATE '2025-06-30'
GROUP BY p.id, p.stock
