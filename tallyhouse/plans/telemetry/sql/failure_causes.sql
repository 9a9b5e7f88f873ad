SELECT regexp_replace(split_part(error_text, chr(10), 1), '[0-9]+', '#', 'g') AS cause, count(*) AS failures,
    count(DISTINCT function_name) AS function_count, min(started_at)::TIMESTAMP AS first_started,
    max(started_at)::TIMESTAMP AS last_started,
    sum(if(ended_at > started_at, epoch_us(ended_at) - epoch_us(started_at), 0)) / 1000000 AS wasted_sec
FROM job_runs WHERE error_text IS NOT NULL GROUP BY 1
