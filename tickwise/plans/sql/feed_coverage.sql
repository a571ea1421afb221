WITH c AS (
  SELECT feed, capture_id, min(arrival_ms) AS s, max(arrival_ms) AS e FROM feed_frames GROUP BY feed, capture_id
), r AS (
  SELECT *, max(e) OVER (PARTITION BY feed ORDER BY s, capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM c
), o AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY feed ORDER BY s, capture_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span FROM r
)
SELECT feed, min(s) AS span_start, max(e) AS span_end, count(*) AS captures FROM o GROUP BY feed, span
