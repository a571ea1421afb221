WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM candle_topic)
SELECT topic, date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS records
FROM r GROUP BY ALL
