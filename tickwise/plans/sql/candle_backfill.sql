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
), toks AS (
  SELECT capture_id, feed, seq, arrival_ms, kind, line, string_split(regexp_replace(line, ',+$', ''), ',') AS t
  FROM g_gt WHERE kind = 'seed' OR (kind = 'update' AND mts >= hwm)
), pieces AS (
  SELECT *, p AS position, t[1] AS c0, t[6 * p - 4 : 6 * p + 1] AS c
  FROM (SELECT *, unnest(range(1, (len(t) - 1) // 6 + 1)) AS p FROM toks WHERE kind = 'seed')
  UNION ALL
  SELECT *, 0 AS p, 0 AS position, t[1] AS c0, t[2:7] AS c FROM toks WHERE len(t) >= 7
), latest AS (
  SELECT capture_id, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS m, max(seq) AS seq FROM toks GROUP BY ALL
), captured AS (
  SELECT * FROM (
    SELECT capture_id, feed, seq, arrival_ms, position, concat_ws(',', c0, array_to_string(c, ',')) AS value,
           CASE WHEN regexp_full_match(c0, '[+-]?[0-9]+') THEN TRY_CAST(c0 AS BIGINT) END AS channel_id, CASE WHEN regexp_full_match(c[1], '[+-]?[0-9]+') THEN TRY_CAST(c[1] AS BIGINT) END AS mts,
           CASE WHEN regexp_full_match(c[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c[2] AS DOUBLE) END AS open, CASE WHEN regexp_full_match(c[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c[3] AS DOUBLE) END AS close, CASE WHEN regexp_full_match(c[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c[4] AS DOUBLE) END AS high, CASE WHEN regexp_full_match(c[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c[5] AS DOUBLE) END AS low, CASE WHEN regexp_full_match(c[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c[6] AS DOUBLE) END AS volume
    FROM pieces WHERE position > 0 OR (capture_id, seq) IN (SELECT (capture_id, seq) FROM latest)
  ) WHERE channel_id IS NOT NULL AND mts IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
), of_feed AS (
  SELECT *, regexp_replace(feed, '^trade:([^:]+):t(.+)$', '\2.\1') AS series FROM captured
), best AS (
  SELECT 'candles.' || series AS topic, * FROM of_feed
  QUALIFY row_number() OVER (PARTITION BY series, mts ORDER BY arrival_ms DESC, capture_id DESC, seq DESC, position) = 1
), sent AS (
  SELECT DISTINCT topic, "partition", mts,
         CASE regexp_extract(topic, '\.([^.]+)$', 1) WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000 END AS tf
  FROM candles
), gaps AS (
  SELECT *, lead(mts) OVER (PARTITION BY topic, "partition" ORDER BY mts) AS next_mts FROM sent WHERE tf IS NOT NULL
)
SELECT g.topic, g."partition", b.mts, b.capture_id, b.seq, b.value
FROM gaps g JOIN best b ON b.topic = g.topic AND b.mts > g.mts AND b.mts < g.next_mts AND (b.mts - g.mts) % g.tf = 0
