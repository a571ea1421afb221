WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM candle_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
), k AS (
  SELECT coalesce(max(CASE WHEN regexp_full_match(row_key, '[+-]?[0-9]+') THEN TRY_CAST(row_key AS BIGINT) END) + 1, 0) AS k0
  FROM candle_archive
)
SELECT CAST(k0 + row_number() OVER (ORDER BY ts_ms, topic, "partition", "offset") - 1 AS VARCHAR) AS row_key,
       tokens[1] AS channel_id, tokens[2] AS "timestamp", tokens[3] AS open, tokens[4] AS close,
       tokens[5] AS high, tokens[6] AS low, tokens[7] AS volume
FROM tk, k WHERE text IS NOT NULL AND len(tokens) >= 7
