WITH g_f AS (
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
), latest AS (
  SELECT capture_id, feed, mts, arg_max(line, seq) AS last FROM g_gt WHERE kind = 'seed' OR (kind = 'update' AND mts >= hwm) GROUP BY ALL
), both_lines AS (
  SELECT l.feed, e.line AS first, l.last
  FROM (FROM latest QUALIFY mts < max(mts) OVER (PARTITION BY capture_id)) l JOIN g_gt e ON e.capture_id = l.capture_id AND e.mts = l.mts AND e.status = 'emitted'
), valid AS (
  SELECT * FROM both_lines WHERE (SELECT len(t) >= 7 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[7] AS DOUBLE) END IS NOT NULL FROM (SELECT string_split(regexp_replace(first, ',+$', ''), ',') AS t)) AND (SELECT len(t) >= 7 AND CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(t[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(t[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[7] AS DOUBLE) END IS NOT NULL FROM (SELECT string_split(regexp_replace(last, ',+$', ''), ',') AS t))
), errors AS (
  SELECT feed, (CAST(split_part(first, ',', 3) AS DOUBLE) + CAST(split_part(first, ',', 4) AS DOUBLE) + CAST(split_part(first, ',', 5) AS DOUBLE) + CAST(split_part(first, ',', 6) AS DOUBLE)) / 4 AS a, (CAST(split_part(last, ',', 3) AS DOUBLE) + CAST(split_part(last, ',', 4) AS DOUBLE) + CAST(split_part(last, ',', 5) AS DOUBLE) + CAST(split_part(last, ',', 6) AS DOUBLE)) / 4 AS b, CAST(split_part(first, ',', 7) AS DOUBLE) AS v, CAST(split_part(last, ',', 7) AS DOUBLE) AS w FROM valid
)
SELECT feed, count(*) AS candles, avg(CASE WHEN abs(a - b) / abs(b) < 1e-12 THEN 0 ELSE abs(a - b) / abs(b) END) AS mean_error,
       max(CASE WHEN abs(a - b) / abs(b) < 1e-12 THEN 0 ELSE abs(a - b) / abs(b) END) AS max_error, sum(v) AS published_volume, sum(w) AS final_volume
FROM errors WHERE b <> 0 GROUP BY feed
