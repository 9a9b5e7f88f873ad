WITH RECURSIVE dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
members AS (
    SELECT DISTINCT customer_id, order_day, product_id FROM dated
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND order_day IS NOT NULL
),
subsets AS (
    SELECT customer_id, order_day, [product_id] AS items FROM members
    UNION ALL
    SELECT customer_id, order_day, list_append(s.items, m.product_id) AS grown
    FROM subsets s JOIN members m USING (customer_id, order_day) WHERE m.product_id > s.items[-1]
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY grown) >= 5
)
SELECT array_to_string(items, ',') AS product_set, len(items) AS set_size, count(*) AS baskets,
    count(DISTINCT customer_id) AS customer_count
FROM subsets WHERE len(items) >= 3 GROUP BY items
