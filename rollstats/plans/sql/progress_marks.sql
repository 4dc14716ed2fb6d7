-- Position in (arrival_ms, seq) order, at every tenth transaction.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
ranked AS (SELECT seq, ts_ms, row_number() OVER (ORDER BY arrival_ms, seq) AS seen FROM tx)
SELECT seq, ts_ms, seen FROM ranked WHERE seen % 10 = 0
