-- Position in (ts_ms, seq, user_id, amount) order, at every tenth event.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, value, ts FROM events
  WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
tx AS (
  SELECT event_id AS seq, 'user' || user_id::VARCHAR AS user_id, value AS amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 AS arrival_ms
  FROM ev
),
ranked AS (SELECT seq, user_id, ts_ms, amount,
                  row_number() OVER (ORDER BY ts_ms, seq, user_id, amount) AS seen FROM tx)
SELECT seq, user_id, ts_ms, amount, seen FROM ranked WHERE seen % 10 = 0
