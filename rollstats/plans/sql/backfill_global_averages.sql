-- All-user rule on the arrival clock: rows of any user at or before j in
-- arrival order aged at most the TTL at j's arrival; empty windows give no row.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT j.seq, j.user_id, j.ts_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM tx j JOIN tx i
  ON (i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq <= j.seq))
 AND j.arrival_ms - i.ts_ms <= 3000
GROUP BY j.seq, j.user_id, j.ts_ms
