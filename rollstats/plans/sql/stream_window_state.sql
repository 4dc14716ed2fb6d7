-- Each user's live 9 s window at the final clock, the largest arrival time.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
clock AS (SELECT max(arrival_ms) AS c FROM tx)
SELECT user_id, fsum(amount) AS window_sum, count(*) AS window_count
FROM tx, clock WHERE arrival_ms <= clock.c AND ts_ms > clock.c - 9000
GROUP BY user_id
