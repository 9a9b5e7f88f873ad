WITH per_run AS (
    SELECT run_id, date_trunc('minute', ts::TIMESTAMP) AS minute_start,
        avg(cpu_pct) FILTER (isfinite(cpu_pct)) AS cpu, max(rss_bytes) AS peak
    FROM (SELECT DISTINCT * FROM run_readings) GROUP BY 1, 2
)
SELECT function_name, minute_start, count(*) AS active_runs, sum(cpu) AS cpu_load, sum(peak) / 1048576 AS memory_mb
FROM per_run LEFT JOIN job_runs USING (run_id) GROUP BY 1, 2
