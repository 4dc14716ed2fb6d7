-- Rows arrived by 16 March 2026 00:00 UTC and not older than one hour then.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, user_id, amount, ts_ms, arrival_ms FROM tx
WHERE arrival_ms <= 1773619200000 AND ts_ms > 1773619200000 - 3600000
