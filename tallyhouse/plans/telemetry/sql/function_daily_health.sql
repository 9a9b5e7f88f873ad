WITH lines AS (
    SELECT min(seq) AS seq, CASE WHEN json_valid(line) THEN line::JSON END AS e FROM run_log_lines GROUP BY line
),
timed AS (
    SELECT *, try_cast(e ->> 'timestamp' AS TIMESTAMP) AS ended_at FROM lines
    WHERE json_type(e -> 'function') = 'VARCHAR' AND json_type(e -> 'status') = 'VARCHAR'
        AND regexp_full_match(e ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
        AND ended_at IS NOT NULL
),
runs AS (
    SELECT e ->> 'function' AS function_name, ended_at::DATE AS run_day, e ->> 'status' AS status,
        try_cast(e ->> 'duration_sec' AS DOUBLE) AS duration
    FROM timed WHERE json_type(e -> 'duration_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
days AS (
    SELECT function_name, run_day, count(*) AS n, count(*) FILTER (status <> 'success') AS failures,
        list(duration ORDER BY duration) AS durations, avg(duration) AS mean
    FROM runs GROUP BY 1, 2
)
SELECT function_name, run_day, n AS runs, failures / n AS failure_rate, durations[(n + 1) // 2] AS p50_sec,
    durations[(95 * n + 99) // 100] AS p95_sec,
    mean / (
        SELECT nullif(avg(duration), 0) FROM runs r
        WHERE r.function_name = d.function_name AND d.run_day - r.run_day BETWEEN 1 AND 7
    ) AS slowdown
FROM days d
