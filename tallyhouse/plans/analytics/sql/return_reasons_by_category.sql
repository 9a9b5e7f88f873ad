WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT category, reason, count(*) AS total_returns, coalesce(sum(refund), 0)::DOUBLE AS total_refund_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS reason_share,
    reason_share / (sum(count(*)) OVER (PARTITION BY reason) / sum(count(*)) OVER ()) AS lift
FROM shop_returns r LEFT JOIN products p ON p.id = r.product_id GROUP BY category, reason
