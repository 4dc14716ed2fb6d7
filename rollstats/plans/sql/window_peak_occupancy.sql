-- Largest keyed 9 s arrival-clock window per user, and where it first occurs.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
sizes AS (
  SELECT j.seq, j.user_id, j.arrival_ms, count(*) AS c
  FROM tx j JOIN tx i ON i.user_id = j.user_id
   AND (i.seq = j.seq
        OR ((i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq < j.seq))
            AND i.ts_ms + 9000 > j.arrival_ms))
  GROUP BY j.seq, j.user_id, j.arrival_ms)
SELECT user_id, count(*) AS transactions, max(c) AS peak_window_count,
       arg_min(seq, (-c, arrival_ms, seq)) AS peak_seq
FROM sizes GROUP BY user_id
