WITH used AS (
    SELECT run_id, started_at::TIMESTAMP AS started_at, ended_at::TIMESTAMP AS ended_at
    FROM job_runs WHERE ended_at > started_at
),
counted AS (
    SELECT a.run_id, a.started_at, count(*) AS open_runs
    FROM used a JOIN used b ON b.started_at <= a.started_at AND a.started_at < b.ended_at GROUP BY 1, 2
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS runs_started, max(open_runs) AS peak_open,
    first(started_at ORDER BY open_runs DESC, started_at) AS peak_at
FROM counted GROUP BY 1
