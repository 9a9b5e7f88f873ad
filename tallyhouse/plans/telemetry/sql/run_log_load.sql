WITH lines AS (
    SELECT min(seq) AS seq, CASE WHEN json_valid(line) THEN line::JSON END AS e FROM run_log_lines GROUP BY line
),
timed AS (
    SELECT *, try_cast(e ->> 'timestamp' AS TIMESTAMP) AS ended_at FROM lines
    WHERE json_type(e -> 'function') = 'VARCHAR' AND json_type(e -> 'status') = 'VARCHAR'
        AND regexp_full_match(e ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?')
        AND ended_at IS NOT NULL
)
SELECT seq, ended_at, e ->> 'function' AS function_name,
    try_cast(e ->> 'duration_sec' AS DOUBLE) AS duration_sec,
    try_cast(e ->> 'cpu_avg' AS DOUBLE) AS cpu_avg,
    try_cast(e ->> 'cpu_max' AS DOUBLE) AS cpu_max,
    try_cast(e ->> 'memory_avg' AS DOUBLE) AS memory_avg,
    try_cast(e ->> 'memory_max' AS DOUBLE) AS memory_max,
    try_cast(e ->> 'sample_count' AS BIGINT) AS sample_count, (e ->> 'status') = 'success' AS succeeded,
    CASE WHEN starts_with(e ->> 'status', 'failed: ') THEN substr(e ->> 'status', 9) END AS error_text
FROM timed
WHERE json_type(e -> 'sample_count') IN ('BIGINT', 'UBIGINT')
    AND json_type(e -> 'duration_sec') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(e -> 'cpu_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(e -> 'cpu_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(e -> 'memory_avg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(e -> 'memory_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
