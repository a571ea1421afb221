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
), e AS (
  SELECT capture_id, feed, seq, arrival_ms, CASE WHEN line IS NULL THEN NULL WHEN line = '' THEN [''] WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS t FROM gt WHERE status = 'emitted'
), p AS (
  SELECT capture_id, feed, seq, arrival_ms, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS mts,
         (CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS DOUBLE) END + CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS DOUBLE) END + CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS DOUBLE) END + CASE WHEN regexp_full_match(t[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS DOUBLE) END) / 4 AS price,
         len(t) >= 7 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[7] AS DOUBLE) END IS NOT NULL AS ok
  FROM e
), aw AS (
  SELECT p.*, s.indicator, s.n, arrival_ms // 60000 - k AS win
  FROM p, (VALUES ('MA7', 2), ('MA3', 3), ('MA5', 5)) s(indicator, n), range(5) r(k)
  WHERE k < s.n AND ok AND mts IS NOT NULL AND price IS NOT NULL
)
SELECT capture_id, feed, indicator, mts, sum(price) OVER w / count(*) OVER w AS value
FROM aw
WINDOW w AS (PARTITION BY capture_id, indicator, win ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
QUALIFY count(*) OVER w % n = 0
