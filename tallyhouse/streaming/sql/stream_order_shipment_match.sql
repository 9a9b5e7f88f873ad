WITH orders AS (
    SELECT * FROM shop_orders WHERE id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id)
)
SELECT o.seq AS order_seq, s.seq AS shipment_seq, coalesce(o.id, s.order_id) AS order_id, o.customer_id, s.carrier,
    CASE WHEN o.seq IS NULL THEN 'no_order' WHEN s.seq IS NULL THEN 'unshipped' ELSE 'matched' END AS match_state
FROM orders o FULL JOIN shop_shipments s ON s.order_id = o.id
