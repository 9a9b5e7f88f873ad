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
)
SELECT seq, run_id, ts::TIMESTAMP AS ts, cpu_pct, rss_bytes / 1048576 AS mem_mb FROM kept
