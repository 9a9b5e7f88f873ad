WITH RECURSIVE customers AS (
    SELECT * FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
products AS (
    SELECT * FROM shop_products WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
sold AS (
    SELECT o.*, p.name AS product_name, p.category, o.quantity::DECIMAL(19, 0) * p.price AS amount
    FROM shop_orders o JOIN products p ON p.id = o.product_id
    WHERE o.quantity IS NOT NULL AND p.price IS NOT NULL
),
counted AS (
    SELECT s.*, c.name AS customer_name FROM sold s JOIN customers c ON c.id = s.customer_id
),
marked AS (
    SELECT *, status IS NOT DISTINCT FROM 'delivered' AS delivered,
        CASE
            WHEN late IS NULL THEN false
            WHEN mark IS NULL THEN true
            WHEN json_type(mark) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN mark::DOUBLE <> 0
            ELSE mark::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
        END AS is_late
    FROM (SELECT *, json(if(json_valid(late), late, NULL)) AS mark FROM shop_shipments)
),
entries AS (
    SELECT 'top_5_customers_by_total_spend' AS section, row_number() OVER (ORDER BY sum(amount) DESC, min(seq)) AS pos,
        customer_id AS item, customer_name AS name, sum(amount)::DOUBLE AS amount
    FROM counted GROUP BY 3, 4 QUALIFY pos <= 5
    UNION ALL BY NAME
    SELECT 'top_5_products_by_revenue' AS section, row_number() OVER (ORDER BY sum(amount) DESC, min(seq)) AS pos,
        product_id::VARCHAR AS item, product_name AS name, sum(amount)::DOUBLE AS amount
    FROM counted GROUP BY 3, 4 QUALIFY pos <= 5
    UNION ALL BY NAME
    SELECT 'shipping_performance_by_carrier' AS section, row_number() OVER (ORDER BY min(seq)) AS pos,
        carrier AS item, count(*) AS total, count(*) FILTER (delivered) AS on_time,
        count(*) FILTER (NOT delivered AND is_late) AS delayed,
        count(*) FILTER (NOT delivered AND NOT is_late) AS undelivered
    FROM marked GROUP BY carrier
    UNION ALL BY NAME
    SELECT 'return_reason_analysis' AS section, row_number() OVER (ORDER BY min(seq)) AS pos,
        reason AS item, count(*) AS total, sum(refund)::DOUBLE AS amount
    FROM shop_returns WHERE refund IS NOT NULL GROUP BY reason
),
latest AS (
    SELECT run_id FROM job_runs
    WHERE function_name = 'build_shop_report' AND error_text IS NULL AND ended_at IS NOT NULL
    ORDER BY ended_at DESC, run_id DESC LIMIT 1
),
usable AS (
    SELECT DISTINCT * FROM run_readings WHERE rss_bytes IS NOT NULL AND run_id IN (FROM latest)
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) AS n,
        epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id) AS age
    FROM usable
),
walk AS (
    SELECT run_id, n, {'n': n, 'age': age, 'size': rss_bytes::HUGEINT} AS held FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.run_id, r.n,
        CASE WHEN r.age - w.held.age >= CASE
            WHEN r.age < 10000000 THEN 100000
            WHEN w.held.size = 0 OR 10 * abs(r.rss_bytes - w.held.size) > abs(w.held.size)
                THEN if(r.age < 60000000, 500000, 5000000)
            ELSE if(r.age < 60000000, 1000000, 10000000)
        END THEN {'n': r.n, 'age': r.age, 'size': r.rss_bytes::HUGEINT} ELSE w.held END
    FROM walk w JOIN numbered r ON r.run_id = w.run_id AND r.n = w.n + 1
),
kept AS (
    SELECT numbered.* FROM numbered JOIN walk USING (run_id, n) WHERE held.n = n
),
ended AS (
    SELECT * FROM job_runs WHERE ended_at IS NOT NULL
),
samples AS (
    SELECT run_id, rss_bytes::HUGEINT AS size,
        (if(isfinite(cpu_pct), cpu_pct, NULL)::DECIMAL(24, 9) * 1000000000)::HUGEINT AS nano_cpu
    FROM kept
),
-- Each figure as a fraction of whole numbers, in units of its last decimal.
fractions (run_id, figure, above, below) AS (
    SELECT run_id, 'duration_sec', (epoch_us(ended_at) - epoch_us(started_at))::HUGEINT, 100::HUGEINT FROM ended
    UNION ALL SELECT run_id, 'cpu_avg', sum(nano_cpu), count(nano_cpu) * 10000000 FROM samples GROUP BY run_id
    UNION ALL SELECT run_id, 'cpu_max', max(nano_cpu), 10000000 FROM samples GROUP BY run_id
    UNION ALL SELECT run_id, 'memory_avg', sum(size) * 100, count(*) * 1048576 FROM samples GROUP BY run_id
    UNION ALL SELECT run_id, 'memory_max', max(size) * 100, 1048576 FROM samples GROUP BY run_id
),
half_even AS (
    SELECT run_id, map(list(figure), list(
        sign(above) * (abs(above) // below + (2 * (abs(above) % below) + abs(above) // below % 2 > below)::INT)
    )) AS units
    FROM fractions WHERE above IS NOT NULL GROUP BY run_id
),
summaries AS (
    SELECT run_id, strftime(make_timestamp(epoch_us(ended_at)), '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
        function_name AS "function", units['duration_sec'] / 10000 AS duration_sec,
        units['cpu_avg'] / 100 AS cpu_avg, units['cpu_max'] / 100 AS cpu_max,
        units['memory_avg'] / 100 AS memory_avg, units['memory_max'] / 100 AS memory_max,
        (SELECT count(*) FROM samples WHERE samples.run_id = ended.run_id) AS sample_count,
        coalesce('failed: ' || error_text, 'success') AS status
    FROM ended JOIN half_even USING (run_id)
),
fields (section, field_name, source) AS (
    VALUES
        ('top_5_customers_by_total_spend', 'customer_id', 'item'),
        ('top_5_customers_by_total_spend', 'customer_name', 'name'),
        ('top_5_customers_by_total_spend', 'total_spent', 'amount'),
        ('top_5_products_by_revenue', 'product_id', 'item'),
        ('top_5_products_by_revenue', 'product_name', 'name'),
        ('top_5_products_by_revenue', 'total_revenue', 'amount'),
        ('shipping_performance_by_carrier', 'carrier', 'item'),
        ('shipping_performance_by_carrier', 'total_shipments', 'total'),
        ('shipping_performance_by_carrier', 'on_time_deliveries', 'on_time'),
        ('shipping_performance_by_carrier', 'delayed_shipments', 'delayed'),
        ('shipping_performance_by_carrier', 'undelivered_shipments', 'undelivered'),
        ('return_reason_analysis', 'reason', 'item'),
        ('return_reason_analysis', 'total_returns', 'total'),
        ('return_reason_analysis', 'total_refund_amount', 'amount')
)
SELECT 'business_metrics' AS block, section, pos, field_name,
    CASE source WHEN 'item' THEN item WHEN 'name' THEN name END AS text_value,
    CASE source
        WHEN 'amount' THEN amount WHEN 'total' THEN total WHEN 'on_time' THEN on_time
        WHEN 'delayed' THEN delayed WHEN 'undelivered' THEN undelivered
    END AS number_value
FROM entries JOIN fields USING (section) WHERE EXISTS (FROM latest)
UNION ALL
SELECT 'performance_metrics', 'run', 1,
    unnest(['duration_sec', 'cpu_avg', 'memory_avg', 'sample_count', 'status']),
    unnest([NULL, NULL, NULL, NULL, status]),
    unnest([duration_sec, cpu_avg, memory_avg, sample_count, NULL])
FROM summaries JOIN latest USING (run_id)
