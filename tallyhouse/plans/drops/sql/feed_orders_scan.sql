WITH files AS (
    SELECT *, file_id = max(file_id) OVER (PARTITION BY drop_id, kind) AS is_newest,
        kind IN ('customers', 'products', 'orders', 'shipments', 'returns') AS is_feed,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN
            CASE WHEN list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN json_extract(body, '$[*]') END
        END END AS elements
    FROM feed_files
),
elements AS (
    SELECT file_id, drop_id, kind, generate_subscripts(elements, 1)::BIGINT AS pos, unnest(elements) AS e
    FROM files WHERE kind = 'orders'
)
SELECT file_id, pos, drop_id,
    CASE WHEN json_type(e -> 'id') = 'VARCHAR' THEN e ->> 'id' END AS id,
    CASE WHEN json_type(e -> 'customer_id') = 'VARCHAR' THEN e ->> 'customer_id' END AS customer_id,
    CASE WHEN json_type(e -> 'product_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(e ->> 'product_id' AS BIGINT) END AS product_id,
    CASE WHEN json_type(e -> 'quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(e ->> 'quantity' AS BIGINT) END AS quantity,
    CASE WHEN json_type(e -> 'date') = 'VARCHAR' THEN e ->> 'date' END AS order_date
FROM elements
