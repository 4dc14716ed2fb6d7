-- Keyed 9 s average at every parsed feed line, the log time as arrival clock.
WITH trimmed AS (
  SELECT line_no, node, line, logged_at, trim(line, ' ' || chr(9)) AS body FROM payment_feed
),
parsed AS (
  SELECT *, regexp_extract(body,
    '^(?:Transaction: )?Transaction\(userId=([^,]+), amount=(-?[0-9]+(?:\.[0-9]+)?(?:E[+-]?[0-9]+)?|NaN|Infinity|-Infinity), timestamp=([+-]?[0-9]+)\)\z',
    ['u', 'a', 't']) AS m
  FROM trimmed
),
good AS (
  SELECT line_no, node, line, logged_at, m.u AS user_id, CAST(m.a AS DOUBLE) AS amount,
         TRY_CAST(m.t AS BIGINT) AS ts_ms
  FROM parsed WHERE m.u <> '' AND m.u <> 'null' AND TRY_CAST(m.t AS BIGINT) IS NOT NULL
),
tx AS (SELECT line_no AS seq, user_id, amount, ts_ms, epoch_us(logged_at) // 1000 AS arrival_ms FROM good)
SELECT j.seq AS line_no, j.user_id, j.ts_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value
FROM tx j JOIN tx i ON i.user_id = j.user_id
 AND (i.seq = j.seq
      OR ((i.arrival_ms < j.arrival_ms OR (i.arrival_ms = j.arrival_ms AND i.seq < j.seq))
          AND i.ts_ms + 9000 > j.arrival_ms))
GROUP BY j.seq, j.user_id, j.ts_ms
