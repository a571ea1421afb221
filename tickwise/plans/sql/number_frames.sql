WITH f AS (SELECT DISTINCT capture_id, feed, seq, arrival_ms FROM feed_frames)
SELECT feed, capture_id, seq, row_number() OVER (PARTITION BY feed ORDER BY arrival_ms, capture_id, seq) AS feed_seq FROM f
