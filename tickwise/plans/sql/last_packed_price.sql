WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM candle_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
), b AS (
  SELECT *, len(tokens) AS k, 7 * greatest((len(tokens) - 2) // 7, 0) AS b FROM tk WHERE text IS NOT NULL
), p AS (
  SELECT topic, "partition", "offset",
         CASE WHEN k < 2 THEN 0 ELSE CASE WHEN regexp_full_match(tokens[b + 2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[b + 2] AS BIGINT) END END AS mts,
         [tokens[b + 3], tokens[b + 4], tokens[b + 5], tokens[b + 6]] AS parts
  FROM b
)
SELECT topic, "partition", "offset", mts,
       list_sum([coalesce(CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END, 0.0) for x in parts]) / 4 AS price
FROM p
WHERE mts IS NOT NULL AND len([x for x in parts if x IS NOT NULL AND CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END IS NULL]) = 0
