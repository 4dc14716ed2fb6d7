-- Each user's 7-day window as of 20 January 2024 00:00 UTC.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, value, ts FROM events
  WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
tx AS (
  SELECT event_id AS seq, 'user' || user_id::VARCHAR AS user_id, value AS amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 AS arrival_ms
  FROM ev
)
SELECT user_id, fsum(amount) AS window_sum, count(*) AS window_count,
       fsum(amount) / count(*) AS average_value
FROM tx WHERE arrival_ms <= 1705708800000 AND ts_ms > 1705708800000 - 604800000
GROUP BY user_id
