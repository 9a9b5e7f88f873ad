WITH arrivals AS (
    SELECT ts, count(*) - 1 AS surplus,
        max(epoch_us(ts)) OVER (PARTITION BY run_id ORDER BY seq) - epoch_us(ts) AS delay
    FROM run_readings GROUP BY run_id, seq, ts
)
SELECT ts::DATE AS reading_day, count(*) AS readings, sum(surplus)::BIGINT AS replays,
    count(*) FILTER (delay > 0) AS late, count(*) FILTER (delay > 1e6) AS over_second,
    count(*) FILTER (delay > 60e6) AS over_minute, count(*) FILTER (delay > 3600e6) AS over_hour,
    max(delay) / 1e6 AS worst_delay_sec
FROM arrivals GROUP BY reading_day
