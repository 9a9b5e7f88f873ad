WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
checked AS (
    SELECT r.seq, r.order_id, r.refund::DOUBLE AS refund, o.id IS NULL AS unknown_order,
        r.product_id <> o.product_id AS other_product, r.refund < 0 AS negative_refund,
        r.refund > 0 AND sum(r.refund) OVER (PARTITION BY r.order_id ORDER BY r.seq)
            > o.quantity::DECIMAL(19, 0) * p.price AS over_refund
    FROM shop_returns r LEFT JOIN orders o ON o.id = r.order_id LEFT JOIN products p ON p.id = o.product_id
)
SELECT seq, finding, order_id, refund
FROM checked UNPIVOT (applies FOR finding IN (unknown_order, other_product, negative_refund, over_refund))
WHERE applies
