WITH pub AS (
  SELECT regexp_replace(topic, '^indicators\.', 'candles.') AS topic, upper(indicator) AS indicator, mts, value
  FROM (WITH r AS (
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
SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN tokens[1] END AS indicator,
       CASE WHEN reason IS NULL THEN i_mts END AS mts, CASE WHEN reason IS NULL THEN i_value END AS value, reason
FROM rr) WHERE reason IS NULL
), rec AS (
  SELECT topic, upper(indicator) AS indicator, mts, value FROM (WITH r AS (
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
QUALIFY count(*) OVER w % n = 0)
), p AS (
  SELECT topic, indicator, mts, count(*) AS n, min(value) AS lo, max(value) AS hi, sum(value) AS total FROM pub GROUP BY ALL
), r AS (
  SELECT topic, indicator, mts, count(*) AS n, min(value) AS lo, max(value) AS hi, sum(value) AS total FROM rec GROUP BY ALL
), j AS (
  SELECT coalesce(p.topic, r.topic) AS topic, coalesce(p.indicator, r.indicator) AS indicator, coalesce(p.mts, r.mts) AS mts,
         p.n AS pn, r.n AS rn, p.lo AS plo, r.lo AS rlo, p.hi AS phi, r.hi AS rhi, p.total AS pt, r.total AS rt
  FROM p FULL OUTER JOIN r ON p.topic = r.topic AND p.indicator = r.indicator AND p.mts = r.mts
)
SELECT topic, indicator, mts, coalesce(pn, 0) AS published_rows, coalesce(rn, 0) AS recomputed_rows,
       plo AS published_min, rlo AS recomputed_min, phi AS published_max, rhi AS recomputed_max,
       CASE WHEN pn IS NULL THEN 'missing' WHEN rn IS NULL THEN 'unexpected'
            WHEN pn = rn AND abs(plo - rlo) <= 1e-9 * greatest(abs(plo), abs(rlo), 1.0)
                 AND abs(phi - rhi) <= 1e-9 * greatest(abs(phi), abs(rhi), 1.0)
                 AND abs(pt - rt) <= 1e-9 * greatest(abs(pt), abs(rt), 1.0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM j
