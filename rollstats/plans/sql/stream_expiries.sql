-- Timer expiries of the keyed 9 s state that have happened by the final clock,
-- the largest arrival time.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
clock AS (SELECT max(arrival_ms) AS c FROM tx)
SELECT seq, user_id, ts_ms, amount, greatest(ts_ms + 9000, arrival_ms) AS expired_at_ms
FROM tx, clock WHERE greatest(ts_ms + 9000, arrival_ms) <= clock.c
