-- Each user's keyed 9 s arrival-clock result at their last arrival.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
last AS (SELECT user_id, arg_max(seq, (arrival_ms, seq)) AS seq FROM tx GROUP BY user_id)
SELECT j.user_id, j.seq, j.ts_ms, j.arrival_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM last l JOIN tx j ON j.seq = l.seq
JOIN tx i ON i.user_id = j.user_id
 AND (i.seq = j.seq
      OR ((i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq < j.seq))
          AND i.ts_ms + 9000 > j.arrival_ms))
GROUP BY j.user_id, j.seq, j.ts_ms, j.arrival_ms
