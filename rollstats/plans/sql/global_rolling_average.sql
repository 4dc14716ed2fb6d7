-- All-user trailing average by event time over the closed 3 s window.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT j.seq, j.user_id, j.ts_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM tx j JOIN tx i
  ON (i.ts_ms < j.ts_ms OR (i.ts_ms = j.ts_ms AND i.seq <= j.seq))
 AND i.ts_ms >= j.ts_ms - 3000
GROUP BY j.seq, j.user_id, j.ts_ms
