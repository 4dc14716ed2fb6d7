-- Valid payments, one per seq, unchanged.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT * FROM tx
