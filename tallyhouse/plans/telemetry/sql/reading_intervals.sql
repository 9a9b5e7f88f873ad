WITH usable AS (
    SELECT DISTINCT * FROM run_readings WHERE rss_bytes IS NOT NULL
),
placed AS (
    SELECT seq, run_id, (epoch_us(ts) - min(epoch_us(ts)) OVER in_order) / 1000000 AS elapsed_sec,
        rss_bytes / 1048576 AS mem_mb,
        abs(rss_bytes - lag(rss_bytes) OVER in_order) / nullif(lag(rss_bytes) OVER in_order, 0) AS mem_change
    FROM usable WINDOW in_order AS (PARTITION BY run_id ORDER BY ts, seq)
)
SELECT *,
    CASE
        WHEN elapsed_sec < 10 THEN 0.1
        WHEN elapsed_sec < 60 THEN if(mem_change <= 0.1, 1, 0.5)
        ELSE if(mem_change <= 0.1, 10, 5)
    END::DOUBLE AS interval_sec
FROM placed
