WITH arrivals AS (
    SELECT drop_id, kind, received_at::TIMESTAMP AS arrived,
        min(arrived) OVER (PARTITION BY drop_id, kind) AS kind_first
    FROM feed_files WHERE kind IN ('customers', 'products', 'orders', 'shipments', 'returns')
),
drops AS (
    SELECT drop_id, count(*) AS files, min(arrived) AS first_at, list(kind) AS kinds,
        CASE WHEN count(DISTINCT kind) = 5 THEN max(kind_first) END AS complete_at
    FROM arrivals GROUP BY drop_id
)
SELECT drop_id, files, first_at,
    coalesce(array_to_string(
        [k FOR k IN ['customers', 'orders', 'products', 'returns', 'shipments'] IF NOT list_contains(kinds, k)], ','
    ), '') AS missing_kinds,
    complete_at,
    (SELECT count(*) FROM arrivals a WHERE a.drop_id = d.drop_id AND a.arrived > d.complete_at) AS files_after
FROM drops d
