WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
checks (check_name, violations, first_seq) AS (
    SELECT 'customer_without_id', count(*), min(seq) FROM shop_customers WHERE id IS NULL
    UNION ALL SELECT 'product_without_id', count(*), min(seq) FROM shop_products WHERE id IS NULL
    UNION ALL SELECT 'order_without_customer', count(*), min(seq) FROM shop_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'order_without_product', count(*), min(seq) FROM shop_orders WHERE product_id IS NULL
    UNION ALL SELECT 'order_without_quantity', count(*), min(seq) FROM shop_orders WHERE quantity IS NULL
    UNION ALL SELECT 'unknown_customer', count(*), min(seq) FROM shop_orders
        WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM shop_customers c WHERE c.id = customer_id)
    UNION ALL SELECT 'unknown_product', count(*), min(seq) FROM shop_orders
        WHERE product_id IS NOT NULL AND NOT EXISTS (FROM shop_products p WHERE p.id = product_id)
    UNION ALL SELECT 'unpriced_product', count(*), min(seq) FROM shop_orders
        WHERE product_id IN (SELECT id FROM products WHERE price IS NULL)
    UNION ALL SELECT 'return_without_refund', count(*), min(seq) FROM shop_returns WHERE refund IS NULL
)
SELECT *, CASE WHEN sum(violations) OVER () = 0 THEN 'success' ELSE 'failed' END AS run_status FROM checks
