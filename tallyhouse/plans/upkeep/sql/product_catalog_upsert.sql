WITH compared AS (
    SELECT *, {'name': name, 'category': category, 'price': price, 'stock': stock} AS content,
        lag(content) OVER (PARTITION BY id ORDER BY seq) AS earlier
    FROM shop_products
)
SELECT seq, id,
    CASE
        WHEN id IS NULL THEN 'rejected' WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier IS NOT DISTINCT FROM content THEN 'unchanged' ELSE 'updated'
    END AS outcome,
    CASE WHEN id IS NOT NULL THEN earlier.price::DOUBLE END AS old_price, price::DOUBLE AS new_price
FROM compared
