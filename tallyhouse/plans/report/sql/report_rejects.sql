WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
screened AS (
    SELECT o.*, CASE
        WHEN customer_id IS NULL THEN 'order_without_customer'
        WHEN product_id IS NULL THEN 'order_without_product'
        WHEN quantity IS NULL THEN 'order_without_quantity'
        WHEN NOT EXISTS (FROM shop_customers c WHERE c.id = customer_id) THEN 'unknown_customer'
        WHEN p.id IS NULL THEN 'unknown_product'
        WHEN price IS NULL THEN 'unpriced_product'
    END AS cause
    FROM shop_orders o LEFT JOIN products p ON p.id = o.product_id
)
SELECT 'orders' AS feed, seq, cause,
    to_json(struct_pack(id, customer_id, product_id, quantity, order_date))::VARCHAR AS record
FROM screened WHERE cause IS NOT NULL
UNION ALL
SELECT 'returns', seq, 'return_without_refund', to_json(struct_pack(id, order_id, product_id, reason, refund))::VARCHAR
FROM shop_returns WHERE refund IS NULL
