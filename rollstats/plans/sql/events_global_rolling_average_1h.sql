-- All-user closed one-hour event-time average; ties ordered by the full identity.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, value, ts FROM events
  WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
tx AS (
  SELECT event_id AS seq, 'user' || user_id::VARCHAR AS user_id, value AS amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 AS arrival_ms
  FROM ev
)
SELECT j.seq, j.user_id, j.ts_ms, j.amount, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM tx j JOIN tx i
  ON (i.ts_ms, i.seq, i.user_id, i.amount) <= (j.ts_ms, j.seq, j.user_id, j.amount)
 AND i.ts_ms >= j.ts_ms - 3600000
GROUP BY j.seq, j.user_id, j.ts_ms, j.amount
