-- The events table as transactions.
WITH ev AS (
  SELECT DISTINCT event_id, user_id, value, ts FROM events
  WHERE user_id IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
),
tx AS (
  SELECT event_id AS seq, 'user' || user_id::VARCHAR AS user_id, value AS amount,
         epoch_us(ts) // 1000 AS ts_ms, epoch_us(ts) // 1000 AS arrival_ms
  FROM ev
)
SELECT seq, user_id, amount, ts_ms, arrival_ms FROM tx
