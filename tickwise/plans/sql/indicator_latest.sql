WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM indicator_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
), p AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[2] AS BIGINT) END AS i_mts,
         CASE WHEN regexp_full_match(tokens[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR tokens[3] IN ('NaN', 'Infinity', '-Infinity')
              THEN TRY_CAST(tokens[3] AS DOUBLE) END AS i_value
  FROM tk
), rr AS (
  SELECT *, CASE WHEN text IS NULL OR text = '' THEN 'empty' WHEN len(tokens) < 3 THEN 'too_short'
                 WHEN i_mts IS NULL OR i_value IS NULL THEN 'bad_number' END AS reason
  FROM p
)
SELECT topic, "partition", upper(tokens[1]) AS indicator, i_mts AS mts, arg_max(i_value, "offset") AS value, max("offset") AS "offset"
FROM rr WHERE reason IS NULL GROUP BY topic, "partition", upper(tokens[1]), i_mts
