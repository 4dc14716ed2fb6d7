-- Average over j and the rows up to 9 s older, from any file; the last file among them revised it.
WITH tx AS (
  SELECT seq, user_id, amount, ts_ms, file_no FROM payment_landings
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT j.seq, j.user_id, j.ts_ms, fsum(i.amount) AS window_sum, count(*) AS window_count,
       fsum(i.amount) / count(*) AS average_value, j.file_no, max(i.file_no) AS revised_file_no
FROM tx j JOIN tx i ON i.user_id = j.user_id AND i.ts_ms > j.ts_ms - 9000
 AND (i.ts_ms < j.ts_ms OR (i.ts_ms = j.ts_ms AND i.seq <= j.seq))
GROUP BY j.seq, j.user_id, j.ts_ms, j.file_no
