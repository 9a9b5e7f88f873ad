WITH timed AS (
    SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros,
        median(micros::DOUBLE) OVER (PARTITION BY function_name) AS usual
    FROM job_runs WHERE error_text IS NULL AND ended_at > started_at
)
SELECT run_id, function_name, micros / 1000000 AS duration_sec, usual / 1000000 AS median_sec, micros / usual AS ratio
FROM timed WHERE micros > 2 * usual
