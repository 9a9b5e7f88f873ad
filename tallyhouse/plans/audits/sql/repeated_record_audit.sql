WITH everything AS (
    SELECT 'shop_customers' AS table_name, seq, id::VARCHAR AS id,
        json_merge_patch(to_json(t), '{"seq": null}')::VARCHAR AS content FROM shop_customers t
    UNION ALL
    SELECT 'shop_products' AS table_name, seq, id::VARCHAR AS id,
        json_merge_patch(to_json(t), '{"seq": null}')::VARCHAR AS content FROM shop_products t
    UNION ALL
    SELECT 'shop_orders' AS table_name, seq, id::VARCHAR AS id,
        json_merge_patch(to_json(t), '{"seq": null}')::VARCHAR AS content FROM shop_orders t
    UNION ALL
    SELECT 'shop_shipments' AS table_name, seq, id::VARCHAR AS id,
        json_merge_patch(to_json(t), '{"seq": null}')::VARCHAR AS content FROM shop_shipments t
    UNION ALL
    SELECT 'shop_returns' AS table_name, seq, id::VARCHAR AS id,
        json_merge_patch(to_json(t), '{"seq": null}')::VARCHAR AS content FROM shop_returns t
),
compared AS (
    SELECT *, CASE WHEN id IS NOT NULL THEN content = lag(content) OVER by_seq END AS resent,
        count(id) OVER by_seq AS nth
    FROM everything WINDOW by_seq AS (PARTITION BY table_name, id ORDER BY seq)
),
names AS (
    SELECT unnest(['shop_customers', 'shop_products', 'shop_orders', 'shop_shipments', 'shop_returns']) AS table_name
)
SELECT table_name, count(seq) AS records, count(seq) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (resent) AS resends, count(*) FILTER (NOT resent) AS revisions,
    coalesce(max(nth), 0) AS most_records
FROM names LEFT JOIN compared USING (table_name) GROUP BY table_name
