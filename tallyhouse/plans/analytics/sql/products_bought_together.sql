WITH dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
members AS (
    SELECT DISTINCT customer_id, order_day, product_id FROM dated
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND order_day IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) / a.holding AS confidence_ab, count(*) / b.holding AS confidence_ba,
    count(*) * (SELECT count(DISTINCT (customer_id, order_day)) FROM members) / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b USING (customer_id, order_day) WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding HAVING count(*) >= 3
