WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM candle_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
), pc AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]+') THEN TRY_CAST(tokens[1] AS BIGINT) END AS c_channel, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[2] AS BIGINT) END AS c_mts,
         CASE WHEN regexp_full_match(tokens[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tokens[3] AS DOUBLE) END AS c_open, CASE WHEN regexp_full_match(tokens[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tokens[4] AS DOUBLE) END AS c_close,
         CASE WHEN regexp_full_match(tokens[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tokens[5] AS DOUBLE) END AS c_high, CASE WHEN regexp_full_match(tokens[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tokens[6] AS DOUBLE) END AS c_low, CASE WHEN regexp_full_match(tokens[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tokens[7] AS DOUBLE) END AS c_volume
  FROM tk
), rs AS (
  SELECT *, CASE WHEN text IS NULL OR text = '' THEN 'empty'
                 WHEN len(tokens) < 7 THEN 'too_short'
                 WHEN c_channel IS NULL OR c_mts IS NULL OR c_open IS NULL OR c_close IS NULL
                      OR c_high IS NULL OR c_low IS NULL OR c_volume IS NULL THEN 'bad_number' END AS reason
  FROM pc
), candles AS (
  SELECT topic, "partition", "offset", ts_ms, c_channel AS channel_id, c_mts AS mts, c_open AS open, c_close AS close, c_high AS high, c_low AS low, c_volume AS volume
  FROM rs WHERE reason IS NULL
), latest AS (
  SELECT topic, mts, close, CASE regexp_extract(topic, '[^.]+$') WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 END AS tf
  FROM candles WHERE regexp_full_match(topic, 'candles[.].+[.][^.]+')
  QUALIFY row_number() OVER (PARTITION BY topic, mts ORDER BY ts_ms DESC, "partition" DESC, "offset" DESC) = 1
), returns AS (
  SELECT topic, tf, mts, close / lag(close) OVER s - 1 AS change
  FROM latest WHERE tf IS NOT NULL WINDOW s AS (PARTITION BY topic ORDER BY mts)
  QUALIFY CAST(mts AS HUGEINT) - lag(mts) OVER s = tf AND close > 0 AND lag(close) OVER s > 0
)
SELECT a.topic AS series_a, b.topic AS series_b, count(*) AS candles, corr(a.change, b.change) AS correlation
FROM returns a JOIN returns b ON a.tf = b.tf AND a.mts = b.mts AND a.topic < b.topic
GROUP BY ALL HAVING count(*) >= 30 AND stddev_pop(a.change) >= 1e-12 AND stddev_pop(b.change) >= 1e-12
