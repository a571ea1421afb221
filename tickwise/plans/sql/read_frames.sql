WITH f AS (SELECT DISTINCT capture_id, feed, seq, arrival_ms, frame FROM feed_frames)
SELECT capture_id, feed, seq, arrival_ms, frame FROM f
WHERE feed IN (SELECT feed FROM subscriptions WHERE active)
