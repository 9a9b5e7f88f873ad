WITH steps AS (
    SELECT carrier, lag(status) OVER history AS from_status, status AS to_status
    FROM shop_shipments WHERE id IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY seq)
    QUALIFY row_number() OVER history > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT carrier, from_status, to_status, count(*) AS changes,
    count(*) / sum(count(*)) OVER (PARTITION BY carrier, from_status) AS share
FROM steps GROUP BY carrier, from_status, to_status
