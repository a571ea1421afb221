WITH s AS (
  SELECT DISTINCT capture_id, seq FROM feed_frames WHERE seq >= 1
), p AS (
  SELECT capture_id, seq, coalesce(lag(seq) OVER (PARTITION BY capture_id ORDER BY seq), 0) AS prev FROM s
)
SELECT capture_id, prev + 1 AS gap_from, seq - 1 AS gap_to FROM p WHERE seq - prev > 1
