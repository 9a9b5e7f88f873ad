WITH RECURSIVE policies (policy, percent, waits, short_waits) AS (
    VALUES ('default', 10, [0.1, 1, 10], [0.1, 0.5, 5]),
        ('sensitive', 2, [0.1, 1, 10], [0.1, 0.5, 5]),
        ('every_second', 10, [1, 1, 1], [1, 1, 1])
),
numbered AS MATERIALIZED (
    SELECT run_id, rss_bytes::HUGEINT AS size, row_number() OVER (PARTITION BY run_id ORDER BY ts, seq) AS n,
        epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id) AS age
    FROM (SELECT DISTINCT * FROM run_readings WHERE rss_bytes IS NOT NULL)
),
walk AS (
    SELECT policies.*, run_id, n, size, {'n': n, 'age': age, 'size': size} AS held FROM policies, numbered WHERE n = 1
    UNION ALL
    SELECT policy, percent, waits, short_waits, r.run_id, r.n, r.size,
        CASE WHEN r.age - w.held.age >= 1000000 * list_extract(
            if(w.held.size = 0 OR 100 * abs(r.size - w.held.size) > percent * abs(w.held.size), short_waits, waits),
            CASE WHEN r.age < 10000000 THEN 1 WHEN r.age < 60000000 THEN 2 ELSE 3 END
        ) THEN {'n': r.n, 'age': r.age, 'size': r.size} ELSE w.held END
    FROM walk w JOIN numbered r ON r.run_id = w.run_id AND r.n = w.n + 1
),
per_run AS (
    SELECT policy, run_id, count(*) AS readings, count(*) FILTER (held.n = n) AS samples, max(size) AS peak,
        max(held.size) AS kept_peak
    FROM walk GROUP BY policy, run_id
)
SELECT policy, count(run_id) AS runs, coalesce(sum(samples), 0)::BIGINT AS kept,
    sum(samples) / sum(readings) AS kept_share, count(*) FILTER (kept_peak < peak) AS peaks_missed,
    avg(kept_peak / nullif(peak, 0)) AS peak_seen
FROM policies LEFT JOIN per_run USING (policy) GROUP BY policy
