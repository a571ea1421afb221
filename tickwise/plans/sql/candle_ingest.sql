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
SELECT capture_id, feed, seq, arrival_ms, 'candles.' || regexp_extract(feed, '^trade:([^:]+):t(.+)$', 2) || '.' || regexp_extract(feed, '^trade:([^:]+):t(.+)$', 1) AS topic,
       unhex(lpad(hex(seq), 16, '0')) AS key, encode(line) AS value
FROM gt WHERE status = 'emitted'
