WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY run_id ORDER BY ts, seq) AS gap
    FROM (SELECT DISTINCT * FROM run_readings)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5000000) OVER (PARTITION BY run_id ORDER BY ts, seq) AS number FROM gaps
)
SELECT run_id, min(ts)::TIMESTAMP AS session_start, max(ts)::TIMESTAMP AS session_end, count(*) AS readings
FROM numbered GROUP BY run_id, number
