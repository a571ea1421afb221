WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM candle_topic)
SELECT topic, "partition", "offset",
       CAST(row_number() OVER (ORDER BY epoch_us("timestamp"), topic, "partition", "offset") - 1 AS VARCHAR) AS row_key
FROM r
