WITH customers AS (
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
counted AS (
    SELECT s.*, c.name AS customer_name FROM sold s JOIN customers c ON c.id = s.customer_id
),
marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'delivered' AS delivered,
        CASE
            WHEN late IS NULL THEN false
            WHEN mark IS NULL THEN true
            WHEN json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN mark::DOUBLE <> 0
            ELSE mark::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
        END AS is_late
    FROM (SELECT *, json(if(json_valid(late), late, NULL)) AS mark FROM shop_shipments)
),
entries AS (
    SELECT 'top_5_customers_by_total_spend' AS section, row_number() OVER (ORDER BY sum(amount) DESC, min(seq)) AS pos,
        customer_id AS item, customer_name AS name, sum(amount)::DOUBLE AS amount
    FROM counted GROUP BY 3, 4 QUALIFY pos <= 5
    UNION ALL BY NAME
    SELECT 'top_5_products_by_revenue' AS section, row_number() OVER (ORDER BY sum(amount) DESC, min(seq)) AS pos,
        product_id::VARCHAR AS item, product_name AS name, sum(amount)::DOUBLE AS amount
    FROM counted GROUP BY 3, 4 QUALIFY pos <= 5
    UNION ALL BY NAME
    SELECT 'shipping_performance_by_carrier' AS section, row_number() OVER (ORDER BY min(seq)) AS pos,
        carrier AS item, count(*) AS total, count(*) FILTER (delivered) AS on_time,
        count(*) FILTER (NOT delivered AND is_late) AS delayed,
        count(*) FILTER (NOT delivered AND NOT is_late) AS undelivered
    FROM marked GROUP BY carrier
    UNION ALL BY NAME
    SELECT 'return_reason_analysis' AS section, row_number() OVER (ORDER BY min(seq)) AS pos,
        reason AS item, count(*) AS total, sum(refund)::DOUBLE AS amount
    FROM shop_returns WHERE refund IS NOT NULL GROUP BY reason
)
SELECT section, pos, item, name, amount, total, on_time, delayed, undelivered FROM entries
