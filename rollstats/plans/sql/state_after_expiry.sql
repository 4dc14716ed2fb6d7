-- Per user and distinct ts_ms t: the user's rows with t < ts_ms < t + 9000.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
fired AS (SELECT DISTINCT user_id, ts_ms AS t FROM tx)
SELECT f.user_id, f.t + 9000 AS fired_at_ms,
       coalesce(fsum(i.amount), 0.0) AS window_sum, count(i.seq) AS window_count
FROM fired f LEFT JOIN tx i ON i.user_id = f.user_id AND i.ts_ms > f.t AND i.ts_ms < f.t + 9000
GROUP BY f.user_id, f.t
