-- Rows missing a user, amount or event time, one per seq, with the first reason.
SELECT DISTINCT seq, user_id, amount, ts_ms, arrival_ms,
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN amount IS NULL THEN 'null_amount' ELSE 'null_ts' END AS reason
FROM payments WHERE user_id IS NULL OR amount IS NULL OR ts_ms IS NULL
