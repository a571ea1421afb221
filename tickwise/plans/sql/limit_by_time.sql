WITH f AS (SELECT DISTINCT capture_id, feed, seq, arrival_ms, frame FROM feed_frames)
SELECT capture_id, feed, seq, arrival_ms, frame FROM f
QUALIFY arrival_ms < min(arrival_ms) OVER (PARTITION BY capture_id) + 1200000
