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
), keep AS (
  SELECT * FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(row_key, '[+-]?[0-9]+') THEN row_key END AS BIGINT) AS k FROM candle_archive)
  WHERE channel_id IS NOT NULL AND "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY channel_id, "timestamp" ORDER BY k IS NULL, k, row_key) = 1
), pairs AS (
  SELECT keep.channel_id, keep."timestamp", keep.row_key, l.topic, l."partition", l."offset",
         keep.open AS archive_open, keep.close AS archive_close, keep.high AS archive_high, keep.low AS archive_low,
         keep.volume AS archive_volume, l.open AS topic_open, l.close AS topic_close, l.high AS topic_high,
         l.low AS topic_low, l.volume AS topic_volume,
         CAST((keep.open IS DISTINCT FROM l.open) AS INT) + CAST((keep.close IS DISTINCT FROM l.close) AS INT)
         + CAST((keep.high IS DISTINCT FROM l.high) AS INT) + CAST((keep.low IS DISTINCT FROM l.low) AS INT)
         + CAST((keep.volume IS DISTINCT FROM l.volume) AS INT) AS cells_differing
  FROM keep JOIN latest l USING (channel_id, "timestamp")
)
SELECT * FROM pairs WHERE cells_differing > 0
