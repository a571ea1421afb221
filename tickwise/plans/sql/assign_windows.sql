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
), pr AS (
  SELECT topic, "partition", "offset", ts_ms, c_mts AS mts, (c_open + c_close + c_high + c_low) / 4 AS price
  FROM rs WHERE reason IS NULL
)
SELECT topic, "partition", "offset", (ts_ms // 60000 - k) * 60000 AS window_start, (ts_ms // 60000 - k) * 60000 + 300000 AS window_end
FROM pr, range(5) r(k)
