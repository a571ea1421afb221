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
  SELECT topic, "partition", mts, open, (open + close + high + low) / 4 AS price FROM candles
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", mts ORDER BY "offset" DESC) = 1
), means AS (
  SELECT *, row_number() OVER s AS n, avg(price) OVER (s ROWS 6 PRECEDING) AS fast, avg(price) OVER (s ROWS 24 PRECEDING) AS slow
  FROM latest WINDOW s AS (PARTITION BY topic, "partition" ORDER BY mts)
), directed AS (
  SELECT *, CASE WHEN fast > slow THEN 'up' ELSE 'down' END AS signal FROM means WHERE n >= 25 AND abs(fast - slow) > 1e-9 * abs(slow)
), turns AS (
  SELECT * FROM directed
  QUALIFY signal <> lag(signal) OVER (PARTITION BY topic, "partition" ORDER BY mts)
), trades AS (
  SELECT turns.topic, turns."partition", turns.signal, turns.n, later.mts, later.open
  FROM turns JOIN means AS later ON later.topic = turns.topic AND later."partition" = turns."partition" AND later.n = turns.n + 1
), paired AS (
  SELECT *, lead(mts) OVER s AS exit_mts, lead(open) OVER s AS exit_price FROM trades WINDOW s AS (PARTITION BY topic, "partition" ORDER BY n)
)
SELECT topic, "partition", mts AS entry_mts, open AS entry_price, exit_mts, exit_price, exit_price / open - 1 AS gain,
       CASE WHEN exit_mts IS NOT NULL THEN product(exit_price / open) OVER (PARTITION BY topic, "partition" ORDER BY n) END AS balance
FROM paired
WHERE signal = 'up' AND (topic, "partition") NOT IN (SELECT (topic, "partition") FROM latest WHERE open <= 0)
