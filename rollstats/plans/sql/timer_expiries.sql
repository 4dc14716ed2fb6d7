-- Timer rule: a row leaves at ts_ms + TTL, or on arrival if that has passed.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, user_id, ts_ms, amount, greatest(ts_ms + 9000, arrival_ms) AS expired_at_ms FROM tx
