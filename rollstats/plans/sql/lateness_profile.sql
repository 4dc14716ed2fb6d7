-- Per user: arrivals on time, stale or future-dated against a 9 s TTL.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT user_id, count(*) AS transactions,
       count(*) FILTER (WHERE arrival_ms - ts_ms >= 0 AND arrival_ms - ts_ms < 9000) AS on_time,
       count(*) FILTER (WHERE arrival_ms - ts_ms >= 9000) AS stale,
       count(*) FILTER (WHERE arrival_ms - ts_ms < 0) AS future_dated,
       max(arrival_ms - ts_ms) AS max_delay_ms
FROM tx GROUP BY user_id
