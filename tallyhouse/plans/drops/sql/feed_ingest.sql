WITH files AS (
    SELECT *, file_id = max(file_id) OVER (PARTITION BY drop_id, kind) AS is_newest,
        kind IN ('customers', 'products', 'orders', 'shipments', 'returns') AS is_feed,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN
            CASE WHEN list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN json_extract(body, '$[*]') END
        END END AS elements
    FROM feed_files
)
SELECT file_id, drop_id, kind,
    CASE
        WHEN NOT is_feed THEN 'ignored' WHEN NOT is_newest THEN 'superseded' WHEN elements IS NULL THEN 'malformed'
        ELSE 'loaded'
    END AS outcome,
    len(elements) AS records
FROM files
