WITH lines AS (
    SELECT min(seq) AS seq, CASE WHEN json_valid(line) THEN line::JSON END AS e FROM run_log_lines GROUP BY line
),
runs AS (
    SELECT seq, e ->> 'function' AS function_name, e ->> 'status' AS status, (e ->> 'status') <> 'success' AS failed
    FROM lines WHERE json_type(e -> 'function') = 'VARCHAR' AND json_type(e -> 'status') = 'VARCHAR'
)
SELECT seq AS alert_seq, function_name, lag(seq, 2) OVER by_seq AS first_seq, status
FROM runs WINDOW by_seq AS (PARTITION BY function_name ORDER BY seq)
QUALIFY failed AND lag(failed, 1) OVER by_seq AND lag(failed, 2) OVER by_seq AND NOT lag(failed, 3, false) OVER by_seq
