-- The all-user one-hour window at 16 March 2026 00:00 UTC, always one row.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT coalesce(fsum(amount), 0.0) AS window_sum, count(*) AS window_count,
       CASE WHEN count(*) > 0 THEN fsum(amount) / count(*) END AS average_value
FROM tx WHERE arrival_ms <= 1773619200000 AND ts_ms > 1773619200000 - 3600000
