SELECT topic, key, value, NULL AS indicator, NULL AS mts, NULL AS average FROM (
WITH f AS (
  SELECT DISTINCT capture_id, feed, seq, arrival_ms, frame FROM feed_frames
), tk AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS tokens
  FROM (SELECT *, translate(frame, '[]"', '') AS line FROM f)
), lg AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[2] AS BIGINT) END AS tok1 FROM tk
), sd AS (
  SELECT capture_id, min(seq) AS seed_seq FROM lg WHERE seq >= 3 AND tok1 IS NOT NULL GROUP BY capture_id
), ck AS (
  SELECT lg.*,
         CASE WHEN seq IN (1, 2) THEN 'handshake'
              WHEN seed_seq IS NULL OR seq < seed_seq THEN 'unparsed'
              WHEN seq = seed_seq THEN 'seed'
              WHEN tok1 IS NOT NULL THEN 'update'
              ELSE 'unparsed' END AS kind
  FROM lg LEFT JOIN sd USING (capture_id)
), hw AS (
  SELECT *, max(mts) OVER (PARTITION BY capture_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
  FROM (SELECT *, CASE WHEN kind IN ('seed', 'update') THEN tok1 END AS mts FROM ck)
), gt AS (
  SELECT *, CASE WHEN kind <> 'update' THEN NULL WHEN mts > hwm THEN 'emitted'
                 WHEN mts = hwm THEN 'revision' ELSE 'late' END AS status
  FROM hw
)
SELECT 'candles.' || regexp_extract(feed, '^trade:([^:]+):t(.+)$', 2) || '.' || regexp_extract(feed, '^trade:([^:]+):t(.+)$', 1) AS topic, unhex(lpad(hex(seq), 16, '0')) AS key, encode(line) AS value
FROM gt WHERE status = 'emitted'
)
UNION ALL
SELECT replace(topic, 'candles.', 'indicators.'), NULL, NULL, indicator, mts, value FROM (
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
), aw AS (
  SELECT pr.*, s.indicator, s.n, ts_ms // 60000 - k AS win
  FROM pr CROSS JOIN (VALUES ('MA7', 2), ('MA3', 3), ('MA5', 5)) AS s(indicator, n) CROSS JOIN range(5) AS g(k)
  WHERE k < s.n
)
SELECT topic, "partition", indicator, mts, sum(price) OVER w / count(*) OVER w AS value
FROM aw
WINDOW w AS (PARTITION BY topic, "partition", indicator, win ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
QUALIFY count(*) OVER w % n = 0
)
