WITH marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'delivered' AS delivered,
        CASE
            WHEN late IS NULL THEN false
            WHEN mark IS NULL THEN true
            WHEN json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN mark::DOUBLE <> 0
            ELSE mark::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
        END AS is_late
    FROM (SELECT *, json(if(json_valid(late), late, NULL)) AS mark FROM shop_shipments)
)
SELECT row_number() OVER (ORDER BY min(seq)) AS pos, carrier, count(*) AS total_shipments,
    count(*) FILTER (delivered) AS on_time_deliveries,
    count(*) FILTER (NOT delivered AND is_late) AS delayed_shipments,
    count(*) FILTER (NOT delivered AND NOT is_late) AS undelivered_shipments
FROM marked GROUP BY carrier
