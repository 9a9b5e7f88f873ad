WITH customers AS (
    SELECT * FROM (
        SELECT *, unnest(range(arrival, 5)) AS batch
        FROM (
            SELECT *, 1 + 4 * (seq - min(seq) OVER ()) // (max(seq) OVER () - min(seq) OVER () + 1) AS arrival
            FROM shop_customers
        )
    ) QUALIFY seq = max(seq) OVER (PARTITION BY batch, id)
),
products AS (
    SELECT * FROM (
        SELECT *, unnest(range(arrival, 5)) AS batch
        FROM (
            SELECT *, 1 + 4 * (seq - min(seq) OVER ()) // (max(seq) OVER () - min(seq) OVER () + 1) AS arrival
            FROM shop_products
        )
    ) QUALIFY seq = max(seq) OVER (PARTITION BY batch, id)
),
orders AS (
    SELECT * FROM (
        SELECT *, unnest(range(arrival, 5)) AS batch
        FROM (
            SELECT *, 1 + 4 * (seq - min(seq) OVER ()) // (max(seq) OVER () - min(seq) OVER () + 1) AS arrival
            FROM shop_orders
        )
    )
),
lines AS (
    SELECT o.batch, o.seq, o.quantity::DECIMAL(19, 0) * p.price AS amount, unnest(['customers', 'products']) AS section,
        unnest([c.id, p.id::VARCHAR]) AS item, unnest([c.name, p.name]) AS name
    FROM orders o
    JOIN customers c ON c.batch = o.batch AND c.id = o.customer_id
    JOIN products p ON p.batch = o.batch AND p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
)
SELECT batch, section, row_number() OVER (PARTITION BY batch, section ORDER BY sum(amount) DESC, min(seq)) AS pos,
    item, name, sum(amount)::DOUBLE AS amount
FROM lines GROUP BY batch, section, item, name QUALIFY pos <= 5
