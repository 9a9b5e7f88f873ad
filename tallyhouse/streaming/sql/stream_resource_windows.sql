WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECONDS, ts::TIMESTAMP) - to_seconds(unnest([0, 30])) AS window_start
    FROM (SELECT DISTINCT * FROM run_readings)
)
SELECT run_id, window_start, count(*) AS readings, avg(cpu_pct) FILTER (isfinite(cpu_pct)) AS cpu_avg,
    max(rss_bytes) / 1048576 AS memory_max
FROM placed GROUP BY run_id, window_start
