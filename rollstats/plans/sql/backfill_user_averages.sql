-- Keyed rule on the arrival clock: j itself plus earlier arrivals of the same
-- user whose ts_ms + TTL is still ahead of j's arrival.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT j.seq, j.user_id, j.ts_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM tx j JOIN tx i ON i.user_id = j.user_id
 AND (i.seq = j.seq
      OR ((i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq < j.seq))
          AND i.ts_ms + 9000 > j.arrival_ms))
GROUP BY j.seq, j.user_id, j.ts_ms
