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
    FROM files
),
fields AS (
    SELECT kind, file_id, pos, unnest(json_keys(e)) AS field_name, unnest(json_type(e, '$.*')) AS found,
        generate_subscripts(json_keys(e), 1) AS place
    FROM elements
),
last_fields AS (
    SELECT * FROM fields QUALIFY place = max(place) OVER (PARTITION BY file_id, pos, field_name)
),
totals AS (
    SELECT kind, count(*) AS all_records FROM elements GROUP BY kind
)
SELECT kind, field_name,
    CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found) END AS json_type,
    count(*) AS records, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id,
    count(*) / any_value(all_records) AS record_share
FROM last_fields JOIN totals USING (kind) GROUP BY 1, 2, 3
