-- Every window definition of window_specs over every valid transaction.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
pairs AS (
  SELECT s.spec_id, j.seq, j.user_id, j.ts_ms, i.amount
  FROM window_specs s, tx j, tx i
  WHERE (s.scope = 'all' OR i.user_id = j.user_id)
    AND CASE WHEN s.clock = 'event' THEN
          (i.ts_ms < j.ts_ms OR (i.ts_ms = j.ts_ms AND i.seq <= j.seq))
          AND (i.ts_ms > j.ts_ms - s.ttl_ms OR (s.closed AND i.ts_ms = j.ts_ms - s.ttl_ms))
        ELSE
          (i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq <= j.seq))
          AND ((s.scope = 'user' AND i.seq = j.seq)
               OR i.ts_ms + s.ttl_ms > j.arrival_ms
               OR (s.closed AND i.ts_ms + s.ttl_ms = j.arrival_ms))
        END)
SELECT spec_id, seq, user_id, ts_ms, fsum(amount) AS window_sum, count(*) AS window_count,
       fsum(amount) / count(*) AS average_value
FROM pairs GROUP BY spec_id, seq, user_id, ts_ms
