SELECT 'customer_id' AS key_column, customer_id AS key_value, count(*) AS order_records, min(seq) AS first_seq
FROM shop_orders WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM shop_customers c WHERE c.id = customer_id)
GROUP BY 2
UNION ALL
SELECT 'product_id', product_id::VARCHAR, count(*), min(seq)
FROM shop_orders WHERE product_id IS NOT NULL AND NOT EXISTS (FROM shop_products p WHERE p.id = product_id) GROUP BY 2
