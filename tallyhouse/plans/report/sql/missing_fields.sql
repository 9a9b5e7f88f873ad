WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT 'shop_customers' AS table_name, seq, 'id' AS field_name FROM shop_customers WHERE id IS NULL
UNION ALL SELECT 'shop_products', seq, 'id' FROM shop_products WHERE id IS NULL
UNION ALL SELECT 'shop_products', seq, 'price' FROM products
    WHERE price IS NULL AND id IN (SELECT product_id FROM shop_orders)
UNION ALL SELECT 'shop_orders', seq, 'customer_id' FROM shop_orders WHERE customer_id IS NULL
UNION ALL SELECT 'shop_orders', seq, 'product_id' FROM shop_orders WHERE product_id IS NULL
UNION ALL SELECT 'shop_orders', seq, 'quantity' FROM shop_orders WHERE quantity IS NULL
UNION ALL SELECT 'shop_returns', seq, 'refund' FROM shop_returns WHERE refund IS NULL
