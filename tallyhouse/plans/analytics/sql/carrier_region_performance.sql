WITH customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
shipments AS (
    SELECT * FROM shop_shipments WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
cells AS (
    SELECT nullif(regexp_extract(c.address, ', ([A-Z][A-Z]) [0-9]{5}$', 1), '') AS region_code, carrier,
        count(*) AS total, count(*) FILTER (status = 'delivered') AS on_time
    FROM shipments s LEFT JOIN orders o ON o.id = s.order_id LEFT JOIN customers c ON c.id = o.customer_id
    GROUP BY 1, 2
)
SELECT *, on_time / total AS on_time_rate, sum(on_time) OVER same_region / sum(total) OVER same_region AS region_rate
FROM cells WINDOW same_region AS (PARTITION BY region_code)
