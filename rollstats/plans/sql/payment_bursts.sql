-- A payment 9 s or more after its user's last one begins a new burst.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
gaps AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) >= 9000, true) AS opens FROM tx
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT user_id, min(ts_ms) AS started_ms, max(ts_ms) AS ended_ms, count(*) AS transactions, fsum(amount) AS total_amount
FROM numbered GROUP BY user_id, burst
