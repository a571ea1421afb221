SELECT channel_id, "timestamp", count(*) AS copies,
       CAST(min(TRY_CAST(row_key AS BIGINT)) AS VARCHAR) AS first_key, CAST(max(TRY_CAST(row_key AS BIGINT)) AS VARCHAR) AS last_key,
       count(DISTINCT (open, close, high, low, volume)) = 1 AS same_cells
FROM candle_archive WHERE channel_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY channel_id, "timestamp" HAVING count(*) > 1
