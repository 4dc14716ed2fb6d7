-- First arrival (any user) at or after i in (arrival_ms, seq) order that finds
-- i older than 3 s; positions are encoded as arrival_ms * 10^12 + seq.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
),
pos AS (SELECT *, arrival_ms::HUGEINT * 1000000000000 + seq AS p FROM tx),
probe AS (
  SELECT *, CASE WHEN arrival_ms - ts_ms > 3000 THEN p
                 ELSE (ts_ms + 3001)::HUGEINT * 1000000000000 END AS q
  FROM pos)
SELECT probe.seq, probe.user_id, probe.ts_ms, probe.amount,
       k.arrival_ms AS expired_at_ms, k.seq AS evicted_by_seq
FROM probe ASOF LEFT JOIN pos k ON probe.q <= k.p
