WITH compared AS (
    SELECT *, row_number() OVER by_seq = 1 OR price IS DISTINCT FROM lag(price) OVER by_seq AS begins
    FROM shop_products WHERE id IS NOT NULL WINDOW by_seq AS (PARTITION BY id ORDER BY seq)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY seq) AS period_no FROM compared
)
SELECT id AS product_id, period_no, any_value(price)::DOUBLE AS price, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY id ORDER BY period_no) AS to_seq, count(*) AS records
FROM numbered GROUP BY id, period_no
