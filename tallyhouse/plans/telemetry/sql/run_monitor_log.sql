WITH RECURSIVE usable AS (
    SELECT DISTINCT * FROM run_readings WHERE rss_bytes IS NOT NULL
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
)
SELECT * FROM summaries
