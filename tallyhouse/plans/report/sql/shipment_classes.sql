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
SELECT seq, id AS shipment_id, carrier, is_late,
    CASE WHEN delivered THEN 'on_time' WHEN is_late THEN 'delayed' ELSE 'undelivered' END AS shipment_class
FROM marked
