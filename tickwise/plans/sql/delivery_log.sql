WITH r AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM candle_topic
), d AS (
  SELECT *, epoch_us("timestamp") // 1000 AS ts_ms, decode(value) AS text FROM r
), tk AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] WHEN regexp_full_match(text, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(text, ',+$', ''), ',') END AS tokens FROM d
)
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(key) = 8 THEN CAST(CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
            THEN ('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616
            ELSE ('0x' || hex(key))::UBIGINT::HUGEINT END AS BIGINT) END AS key_seq,
       text AS value, ts_ms - min(ts_ms) OVER (PARTITION BY topic) AS elapsed_ms
FROM tk
