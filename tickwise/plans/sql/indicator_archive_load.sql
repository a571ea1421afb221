WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM indicator_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
)
SELECT CAST(row_number() OVER (ORDER BY ts_ms, topic, "partition", "offset") - 1 AS VARCHAR) AS row_key,
       tokens[1] AS indicator, tokens[2] AS "timestamp", tokens[3] AS value
FROM tk WHERE text IS NOT NULL AND len(tokens) >= 3
