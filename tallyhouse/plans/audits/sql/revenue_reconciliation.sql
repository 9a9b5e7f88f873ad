WITH products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
returns AS (
    SELECT * FROM shop_returns WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
records AS (
    SELECT *, to_json((customer_id, product_id, quantity, order_date)) AS content,
        if(regexp_full_match(order_date, '\d{4}-\d\d-\d\d'), try_cast(order_date AS DATE), NULL) AS order_day
    FROM shop_orders
),
judged AS (
    SELECT *, CASE
        WHEN id IS NULL OR seq = max(seq) OVER (PARTITION BY id) THEN 'current'
        WHEN content = lead(content) OVER (PARTITION BY id ORDER BY seq) THEN 'resent'
        ELSE 'amended'
    END AS fate
    FROM records
),
counted AS (
    SELECT strftime(order_day, '%Y-%m') AS order_month, fate, quantity::DECIMAL(19, 0) * price AS amount,
        if(fate = 'current', (SELECT coalesce(sum(refund), 0) FROM returns r WHERE r.order_id = o.id), 0) AS paid_back
    FROM judged o JOIN products p ON p.id = o.product_id
    WHERE amount IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers)
)
SELECT order_month, sum(amount)::DOUBLE AS reported, sum(if(fate = 'resent', amount, 0))::DOUBLE AS resent,
    sum(if(fate = 'amended', amount, 0))::DOUBLE AS amended, sum(paid_back)::DOUBLE AS refunded,
    (sum(if(fate = 'current', amount, 0)) - sum(paid_back))::DOUBLE AS net_revenue
FROM counted GROUP BY order_month
