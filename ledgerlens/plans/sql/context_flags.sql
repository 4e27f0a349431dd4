WITH tx AS (SELECT DISTINCT *, CAST(hour(CAST(created_ts AS TIMESTAMP)) AS INTEGER) AS created_hour FROM transfers)
SELECT transaction_id, created_hour, created_hour BETWEEN 0 AND 5 AS is_night,
       send_amount >= 900 AND send_amount < 1000 AS near_threshold,
       coalesce(status = 'failed', false) AS is_failed
FROM tx
