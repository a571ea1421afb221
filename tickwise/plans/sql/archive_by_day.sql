SELECT * EXCLUDE (mts), CASE WHEN mts BETWEEN -62135596800000 AND 253402300799999 THEN DATE '1970-01-01' + CAST(floor(mts / 86400000) AS INTEGER) END AS day
FROM (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS mts
  FROM (
WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM candle_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
), tt AS (
  SELECT tokens[1] AS channel_id, tokens[2] AS "timestamp", tokens[3] AS open, tokens[4] AS close,
         tokens[5] AS high, tokens[6] AS low, tokens[7] AS volume, ts_ms, topic, "partition", "offset"
  FROM tk WHERE text IS NOT NULL AND len(tokens) >= 7
), latest AS (
  SELECT * FROM tt QUALIFY row_number() OVER (PARTITION BY channel_id, "timestamp" ORDER BY ts_ms DESC, "offset" DESC, topic DESC, "partition" DESC) = 1
), ak AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(row_key, '[+-]?[0-9]+') THEN row_key END AS BIGINT) AS k FROM candle_archive
), keep AS (
  SELECT * FROM ak WHERE channel_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id, "timestamp" ORDER BY k IS NULL, k, row_key) = 1
), top AS (SELECT coalesce(max(k) + 1, 0) AS k0 FROM ak)
SELECT keep.row_key, keep.channel_id, keep."timestamp",
       CASE WHEN l.ts_ms IS NOT NULL THEN l.open ELSE keep.open END AS open,
       CASE WHEN l.ts_ms IS NOT NULL THEN l.close ELSE keep.close END AS close,
       CASE WHEN l.ts_ms IS NOT NULL THEN l.high ELSE keep.high END AS high,
       CASE WHEN l.ts_ms IS NOT NULL THEN l.low ELSE keep.low END AS low,
       CASE WHEN l.ts_ms IS NOT NULL THEN l.volume ELSE keep.volume END AS volume
FROM keep LEFT JOIN latest l USING (channel_id, "timestamp")
UNION ALL
SELECT CAST(k0 + row_number() OVER (ORDER BY l.ts_ms, l.topic, l."partition", l."offset") - 1 AS VARCHAR),
       l.channel_id, l."timestamp", l.open, l.close, l.high, l.low, l.volume
FROM latest l, top WHERE NOT EXISTS (SELECT 1 FROM keep WHERE keep.channel_id = l.channel_id AND keep."timestamp" = l."timestamp")
UNION ALL
SELECT row_key, channel_id, "timestamp", open, close, high, low, volume FROM ak
WHERE channel_id IS NULL OR "timestamp" IS NULL
  )
)
