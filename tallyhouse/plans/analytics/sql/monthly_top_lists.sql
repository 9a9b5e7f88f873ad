WITH customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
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
counted AS (
    SELECT s.*, c.name AS customer_name FROM sold s JOIN customers c ON c.id = s.customer_id
),
lines AS (
    SELECT date_trunc('month', order_day) AS starts, seq, amount, unnest(['customers', 'products']) AS section,
        unnest([customer_id, product_id::VARCHAR]) AS item, unnest([customer_name, product_name]) AS name
    FROM counted WHERE order_day IS NOT NULL
),
ranked AS (
    SELECT starts, section, item, name, sum(amount) AS total,
        row_number() OVER (PARTITION BY starts, section ORDER BY sum(amount) DESC, min(seq)) AS pos
    FROM lines GROUP BY starts, section, item, name
)
SELECT strftime(a.starts, '%Y-%m') AS order_month, a.section, a.pos, a.item, a.name, a.total::DOUBLE AS amount,
    b.pos AS previous_pos
FROM ranked a
LEFT JOIN ranked b ON b.section = a.section AND b.item = a.item AND b.starts + INTERVAL 1 MONTH = a.starts
WHERE a.pos <= 5
