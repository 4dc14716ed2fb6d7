-- Size of the one-hour state at every snapshot instant, empty ones included.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT s.snap_id, s.as_of_ms, count(DISTINCT t.user_id) AS live_users, count(t.seq) AS window_count,
       coalesce(fsum(t.amount), 0.0) AS window_sum,
       CASE WHEN count(t.seq) > 0 THEN fsum(t.amount) / count(t.seq) END AS average_value
FROM snapshot_times s LEFT JOIN tx t ON t.arrival_ms <= s.as_of_ms AND t.ts_ms > s.as_of_ms - 3600000
GROUP BY s.snap_id, s.as_of_ms
