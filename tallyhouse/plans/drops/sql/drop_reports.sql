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
    FROM files WHERE is_feed AND is_newest
),
records AS (
    SELECT drop_id, kind, pos, e, nullif((e -> 'id')::VARCHAR, 'null') AS id, e ->> 'name' AS name,
        e -> (CASE kind WHEN 'products' THEN 'price' WHEN 'orders' THEN 'quantity' ELSE 'refund' END) AS given,
        CASE WHEN json_type(given) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN given::VARCHAR::DECIMAL(19, 8) END AS number
    FROM elements
),
masters AS (
    SELECT * FROM records QUALIFY pos = max(pos) OVER (PARTITION BY drop_id, kind, id)
),
matched AS (
    SELECT o.drop_id, o.pos, c.id AS customer, c.name AS customer_name, p.id AS product, p.name AS product_name,
        o.number * p.number AS amount
    FROM records o
    LEFT JOIN masters c ON c.kind = 'customers' AND c.drop_id = o.drop_id AND c.id = (o.e -> 'customer_id')::VARCHAR
    LEFT JOIN masters p ON p.kind = 'products' AND p.drop_id = o.drop_id AND p.id = (o.e -> 'product_id')::VARCHAR
    WHERE o.kind = 'orders'
),
drops AS (
    SELECT drop_id, count(*) FILTER (is_feed) AS present, count(elements) FILTER (is_feed) AS parsed,
        sum(len(elements)) FILTER (is_feed) AS size
    FROM files WHERE is_newest GROUP BY drop_id
),
verdicts AS (
    SELECT drop_id,
        CASE
            WHEN present < 5 THEN 'missing_file'
            WHEN parsed < 5 THEN 'malformed_file'
            WHEN drop_id IN (SELECT drop_id FROM records WHERE kind IN ('customers', 'products') AND id IS NULL)
                THEN 'missing_id'
            WHEN drop_id IN (SELECT drop_id FROM matched WHERE customer IS NULL OR product IS NULL) THEN 'unknown_key'
            WHEN drop_id IN (SELECT drop_id FROM matched WHERE amount IS NULL)
                OR drop_id IN (SELECT drop_id FROM records WHERE kind = 'returns' AND number IS NULL) THEN 'bad_number'
            ELSE 'success'
        END AS verdict,
        CASE WHEN parsed = 5 THEN size::BIGINT END AS records
    FROM drops
),
shipments AS (
    SELECT drop_id, pos, nullif((e -> 'carrier')::VARCHAR, 'null') AS carrier, e ->> 'status' AS status,
        (e -> 'late')::VARCHAR AS late
    FROM records WHERE kind = 'shipments'
),
marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'delivered' AS delivered,
        CASE
            WHEN late IS NULL THEN false
            WHEN mark IS NULL THEN true
            WHEN json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN mark::DOUBLE <> 0
            ELSE mark::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
        END AS is_late
    FROM (SELECT *, json(if(json_valid(late), late, NULL)) AS mark FROM shipments)
),
returns AS (
    SELECT *, nullif((e -> 'reason')::VARCHAR, 'null') AS reason FROM records WHERE kind = 'returns'
),
entries AS (
    SELECT drop_id, 'customers' AS section, customer ->> '$' AS item, customer_name AS name,
        sum(amount)::DOUBLE AS amount,
        row_number() OVER (PARTITION BY drop_id ORDER BY sum(amount) DESC, min(pos)) AS place
    FROM matched GROUP BY drop_id, customer, customer_name QUALIFY place <= 5
    UNION ALL BY NAME
    SELECT drop_id, 'products' AS section, product ->> '$' AS item, product_name AS name,
        sum(amount)::DOUBLE AS amount,
        row_number() OVER (PARTITION BY drop_id ORDER BY sum(amount) DESC, min(pos)) AS place
    FROM matched GROUP BY drop_id, product, product_name QUALIFY place <= 5
    UNION ALL BY NAME
    SELECT drop_id, 'carriers' AS section, carrier ->> '$' AS item, count(*) AS total,
        count(*) FILTER (delivered) AS on_time, count(*) FILTER (NOT delivered AND is_late) AS delayed,
        count(*) FILTER (NOT delivered AND NOT is_late) AS undelivered,
        row_number() OVER (PARTITION BY drop_id ORDER BY min(pos)) AS place
    FROM marked GROUP BY drop_id, carrier
    UNION ALL BY NAME
    SELECT drop_id, 'reasons' AS section, reason ->> '$' AS item, count(*) AS total, sum(number)::DOUBLE AS amount,
        row_number() OVER (PARTITION BY drop_id ORDER BY min(pos)) AS place
    FROM returns GROUP BY drop_id, reason
)
SELECT drop_id, section, place AS pos, item, name, amount, total, on_time, delayed, undelivered
FROM entries JOIN verdicts USING (drop_id) WHERE verdict = 'success'
