WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(row_key, '[0-9]+') THEN TRY_CAST(row_key AS BIGINT) END AS k FROM candle_archive
), rep AS (
  SELECT coalesce(sum(c - 1), 0) AS repeated_candles FROM (
    SELECT count(*) AS c FROM candle_archive WHERE channel_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY channel_id, "timestamp")
)
SELECT count(*) AS rows, count(*) FILTER (WHERE NOT regexp_full_match(row_key, '[0-9]+')) AS non_numeric,
       min(k) AS min_key, max(k) AS max_key, max(k) - min(k) + 1 - count(k) AS missing,
       CAST(any_value(repeated_candles) AS BIGINT) AS repeated_candles
FROM n, rep
