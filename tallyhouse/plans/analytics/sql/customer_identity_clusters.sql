WITH RECURSIVE customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
contacts AS (
    SELECT id, lower(trim(email, ' ')) AS contact FROM customers WHERE contains(email, '@')
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers WHERE length(digits) >= 7
),
links AS (
    SELECT a.id AS source, b.id AS target FROM contacts a JOIN contacts b USING (contact)
),
reached AS (
    SELECT id, id AS other FROM customers
    UNION
    SELECT id, target FROM reached JOIN links ON source = other
),
spend AS (
    SELECT customer_id AS other, sum(amount) AS spent FROM sold GROUP BY customer_id
)
SELECT id AS customer_id, min(other) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(spent), 0)::DOUBLE AS cluster_spent
FROM reached LEFT JOIN spend USING (other) GROUP BY id
