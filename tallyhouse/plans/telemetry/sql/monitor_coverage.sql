WITH spans AS (
    SELECT run_id, count(DISTINCT seq) AS usable, min(ts) AS first_at, max(ts) AS last_at
    FROM run_readings WHERE rss_bytes IS NOT NULL GROUP BY run_id
)
SELECT run_id, function_name,
    CASE
        WHEN function_name IS NULL THEN 'unknown_run'
        WHEN usable IS NULL THEN 'no_readings'
        WHEN ended_at IS NULL THEN 'no_end'
        WHEN first_at < started_at - INTERVAL 5 SECOND OR last_at > ended_at + INTERVAL 5 SECOND THEN 'outside_run'
        WHEN first_at > started_at + INTERVAL 5 SECOND OR last_at < ended_at - INTERVAL 5 SECOND THEN 'partial'
        ELSE 'covered'
    END AS coverage,
    coalesce(usable, 0) AS readings, first_at::TIMESTAMP AS first_reading, last_at::TIMESTAMP AS last_reading
FROM job_runs FULL JOIN spans USING (run_id)
