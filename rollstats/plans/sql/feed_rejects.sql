-- Feed lines that are not a well-formed printed transaction.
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
)
SELECT line_no, node, line FROM payment_feed WHERE line_no NOT IN (SELECT line_no FROM good)
