WITH a AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM candle_topic UNION ALL SELECT topic, "partition", "offset" FROM indicator_topic)
), t AS (
  SELECT topic, count(*) AS records,
         't' || regexp_extract(topic, '^([^.]+)\.(.+)\.([^.]+)$', 2) AS symbol,
         regexp_extract(topic, '^([^.]+)\.(.+)\.([^.]+)$', 3) AS timeframe
  FROM a GROUP BY topic
), s AS (
  SELECT symbol, timeframe, bool_or(active) AS any_active FROM subscriptions GROUP BY symbol, timeframe
)
SELECT topic, records, CASE WHEN s.any_active IS NULL THEN 'unknown' ELSE 'inactive' END AS status
FROM t LEFT JOIN s USING (symbol, timeframe)
WHERE s.any_active IS NULL OR NOT s.any_active
