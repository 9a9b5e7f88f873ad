WITH RECURSIVE dated AS (
    SELECT *, if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
members AS (
    SELECT DISTINCT customer_id, order_day, product_id FROM dated
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND order_day IS NOT NULL
),
edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM members a JOIN members b USING (customer_id, order_day) WHERE a.product_id <> b.product_id GROUP BY 1, 2
),
nodes AS MATERIALIZED (
    SELECT source AS product_id, count(*) AS neighbours, 1 / count(*) OVER () AS even FROM edges GROUP BY source
),
scores AS (
    SELECT 0 AS iteration, product_id, even, even AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores JOIN edges ON source = product_id WHERE iteration < 20 GROUP BY iteration, target, even
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE iteration = 20
