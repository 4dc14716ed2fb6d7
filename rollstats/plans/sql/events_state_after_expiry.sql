-- Per user and distinct event time t: the user's rows with t < ts_ms < t + 7 days.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, value, ts FROM events
  WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
tx AS (
  SELECT event_id AS seq, 'user' || user_id::VARCHAR AS user_id, value AS amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 AS arrival_ms
  FROM ev
),
fired AS (SELECT DISTINCT user_id, ts_ms AS t FROM tx)
SELECT f.user_id, f.t + 604800000 AS fired_at_ms,
       coalesce(fsum(i.amount), 0.0) AS window_sum, count(i.seq) AS window_count
FROM fired f LEFT JOIN tx i ON i.user_id = f.user_id AND i.ts_ms > f.t AND i.ts_ms < f.t + 604800000
GROUP BY f.user_id, f.t
