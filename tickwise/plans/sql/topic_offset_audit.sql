WITH a AS (
  SELECT topic, "partition", "offset" FROM candle_topic UNION ALL SELECT topic, "partition", "offset" FROM indicator_topic
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM a GROUP BY topic, "partition"
