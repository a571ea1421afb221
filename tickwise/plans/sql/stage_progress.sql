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
), g_f AS (
  SELECT DISTINCT capture_id, feed, seq, arrival_ms, frame FROM feed_frames
), g_tk AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
  FROM (SELECT *, translate(frame, '[]"', '') AS line FROM g_f)
), g_lg AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[2] AS BIGINT) END AS tok1 FROM g_tk
), g_sd AS (
  SELECT capture_id, min(seq) AS seed_seq FROM g_lg WHERE seq >= 3 AND tok1 IS NOT NULL GROUP BY capture_id
), g_ck AS (
  SELECT g_lg.*,
         CASE WHEN seq IN (1, 2) THEN 'handshake'
              WHEN seed_seq IS NULL OR seq < seed_seq THEN 'unparsed'
              WHEN seq = seed_seq THEN 'seed'
              WHEN tok1 IS NOT NULL THEN 'update'
              ELSE 'unparsed' END AS kind
  FROM g_lg LEFT JOIN g_sd USING (capture_id)
), g_hw AS (
  SELECT *, max(mts) OVER (PARTITION BY capture_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
  FROM (SELECT *, CASE WHEN kind IN ('seed', 'update') THEN tok1 END AS mts FROM g_ck)
), g_gt AS (
  SELECT *, CASE WHEN kind <> 'update' THEN NULL WHEN mts > hwm THEN 'emitted'
                 WHEN mts = hwm THEN 'revision' ELSE 'late' END AS status
  FROM g_hw
), a_t AS (
  SELECT *, CASE WHEN regexp_full_match(channel_id, '[+-]?[0-9]+') THEN TRY_CAST(channel_id AS BIGINT) END AS c_channel, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS c_mts,
         CASE WHEN regexp_full_match(open, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open AS DOUBLE) END AS c_open, CASE WHEN regexp_full_match(close, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close AS DOUBLE) END AS c_close, CASE WHEN regexp_full_match(high, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high AS DOUBLE) END AS c_high,
         CASE WHEN regexp_full_match(low, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low AS DOUBLE) END AS c_low, CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DOUBLE) END AS c_volume
  FROM candle_archive
), a_r AS (
  SELECT *, CASE WHEN channel_id IS NULL OR "timestamp" IS NULL OR open IS NULL OR close IS NULL OR high IS NULL
                      OR low IS NULL OR volume IS NULL THEN 'missing_cell'
                 WHEN c_channel IS NULL OR c_mts IS NULL OR c_open IS NULL OR c_close IS NULL OR c_high IS NULL
                      OR c_low IS NULL OR c_volume IS NULL THEN 'bad_number' END AS reason
  FROM a_t
), channels AS (
  SELECT channel_id, min(topic) AS topic FROM candles GROUP BY channel_id HAVING count(DISTINCT topic) = 1
), archived AS (
  SELECT CAST(row_key AS BIGINT) AS k, topic, c_mts AS mts, c_open AS open, c_close AS close, c_high AS high, c_low AS low, c_volume AS volume
  FROM a_r JOIN channels ON c_channel = channels.channel_id WHERE reason IS NULL
), i_r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM indicator_topic
), i_d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM i_r
), i_tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM i_d
), i_p AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[2] AS BIGINT) END AS i_mts,
         CASE WHEN regexp_full_match(tokens[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR tokens[3] IN ('NaN', 'Infinity', '-Infinity')
              THEN TRY_CAST(tokens[3] AS DOUBLE) END AS i_value
  FROM i_tk
), i_rr AS (
  SELECT *, CASE WHEN text IS NULL OR text = '' THEN 'empty' WHEN len(tokens) < 3 THEN 'too_short'
                 WHEN i_mts IS NULL OR i_value IS NULL THEN 'bad_number' END AS reason
  FROM i_p
)
SELECT feed, active,
       (SELECT max(mts) FROM g_gt WHERE g_gt.feed = s.feed AND kind IN ('seed', 'update')) AS captured_mts,
       (SELECT max(mts) FROM candles WHERE topic = 'candles.' || substr(symbol, 2) || '.' || timeframe) AS published_mts,
       (SELECT max(i_mts) FROM i_rr WHERE reason IS NULL AND topic = 'indicators.' || substr(symbol, 2) || '.' || timeframe) AS averaged_mts,
       (SELECT max(mts) FROM archived WHERE topic = 'candles.' || substr(symbol, 2) || '.' || timeframe) AS archived_mts
FROM subscriptions s
