SELECT tracking, count(DISTINCT order_id) AS order_count, count(DISTINCT carrier) AS carrier_count,
    count(*) AS records, arg_min(order_id, seq) AS first_order_id
FROM shop_shipments WHERE tracking IS NOT NULL AND order_id IS NOT NULL
GROUP BY tracking HAVING order_count > 1
