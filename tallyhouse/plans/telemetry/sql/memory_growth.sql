WITH placed AS (
    SELECT *, lag(rss_bytes) OVER in_order AS earlier, (epoch_us(ts) - min(epoch_us(ts)) OVER in_order) / 1000000 AS age
    FROM (SELECT DISTINCT * FROM run_readings WHERE rss_bytes > 0)
    WINDOW in_order AS (PARTITION BY run_id ORDER BY ts, seq)
)
SELECT run_id, count(*) AS readings, first(rss_bytes ORDER BY ts, seq) / 1048576 AS first_mb,
    last(rss_bytes ORDER BY ts, seq) / 1048576 AS last_mb,
    count(*) FILTER (10 * rss_bytes::HUGEINT > 11 * earlier::HUGEINT) AS jumps,
    round(regr_slope(rss_bytes / 1048576, age), 9) + 0 AS slope_mb_per_sec
FROM placed GROUP BY run_id HAVING count(DISTINCT ts) > 1
