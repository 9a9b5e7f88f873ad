WITH uses (field_name, spelling, seq) AS (
    SELECT 'carrier', carrier, seq FROM shop_shipments
    UNION ALL SELECT 'status', status, seq FROM shop_shipments
    UNION ALL SELECT 'reason', reason, seq FROM shop_returns
    UNION ALL SELECT 'category', category, seq FROM shop_products
),
spellings AS (
    SELECT field_name, spelling, lower(regexp_replace(trim(spelling, ' '), ' +', ' ', 'g')) AS folded,
        count(*) AS records, min(seq) AS first_seq
    FROM uses WHERE spelling IS NOT NULL GROUP BY field_name, spelling
)
SELECT field_name, spelling, folded, records,
    first_value(spelling) OVER (PARTITION BY field_name, folded ORDER BY records DESC, first_seq) AS usual_spelling
FROM spellings QUALIFY count(*) OVER (PARTITION BY field_name, folded) > 1
