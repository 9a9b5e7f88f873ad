WITH prices AS (
    SELECT id AS product_id, arg_min_null(price, seq) AS earliest, arg_max_null(price, seq) AS latest
    FROM shop_products GROUP BY id
),
changed AS (
    SELECT product_id, earliest, latest, sum(quantity)::BIGINT AS units,
        units::DECIMAL(19, 0) * (latest - earliest) AS difference
    FROM prices JOIN shop_orders USING (product_id)
    WHERE earliest <> latest AND quantity IS NOT NULL GROUP BY product_id, earliest, latest
)
SELECT product_id, earliest::DOUBLE AS first_price, latest::DOUBLE AS last_price, units,
    difference::DOUBLE AS restated, row_number() OVER (ORDER BY abs(difference) DESC, product_id) AS pos
FROM changed
