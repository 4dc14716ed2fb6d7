-- Each user's one-hour window at every snapshot instant.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT s.snap_id, s.as_of_ms, t.user_id, fsum(t.amount) AS window_sum, count(*) AS window_count,
       fsum(t.amount) / count(*) AS average_value
FROM snapshot_times s JOIN tx t ON t.arrival_ms <= s.as_of_ms AND t.ts_ms > s.as_of_ms - 3600000
GROUP BY s.snap_id, s.as_of_ms, t.user_id
