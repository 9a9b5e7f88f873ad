WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
totals AS (
    SELECT p.id,
        (SELECT coalesce(sum(amount), 0) FROM sold WHERE product_id = p.id) AS gross,
        (SELECT coalesce(sum(refund), 0) FROM shop_returns WHERE product_id = p.id) AS refunds,
        (SELECT count(*) FROM shop_returns WHERE product_id = p.id) AS return_records,
        (
            SELECT reason FROM shop_returns r WHERE product_id = p.id AND reason IS NOT NULL
            GROUP BY reason ORDER BY count(*) DESC, min(r.seq) LIMIT 1
        ) AS top_reason
    FROM products p
)
SELECT id AS product_id, gross::DOUBLE AS gross_revenue, refunds::DOUBLE AS refunded,
    (gross - refunds)::DOUBLE AS net_revenue, return_records, top_reason
FROM totals
