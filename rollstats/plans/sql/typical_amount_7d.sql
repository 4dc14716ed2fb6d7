-- Each user's median amount over the seven days up to every payment; NaN is left out.
WITH tx AS (
  SELECT DISTINCT seq, user_id, amount, ts_ms FROM payments
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT j.seq, j.user_id, j.ts_ms,
       quantile_disc(i.amount, 0.5) FILTER (i.amount::VARCHAR <> 'nan') AS median_amount,
       count(*) FILTER (i.amount::VARCHAR <> 'nan') AS amount_count
FROM tx j JOIN tx i
  ON i.user_id = j.user_id
 AND (i.ts_ms < j.ts_ms OR (i.ts_ms = j.ts_ms AND i.seq <= j.seq))
 AND i.ts_ms::HUGEINT > j.ts_ms::HUGEINT - 604800000
GROUP BY j.seq, j.user_id, j.ts_ms
