SELECT * FROM shop_orders
QUALIFY id IS NULL OR json_array(customer_id, product_id, quantity, order_date)
    IS DISTINCT FROM lag(json_array(customer_id, product_id, quantity, order_date)) OVER (PARTITION BY id ORDER BY seq)
