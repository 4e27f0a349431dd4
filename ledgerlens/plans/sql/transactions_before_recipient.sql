WITH tx AS (SELECT DISTINCT * FROM transfers)
SELECT t.transaction_id, t.recipient_id, t.created_ts, r.created_ts AS recipient_created_ts,
       CAST(floor(epoch(CAST(t.created_ts AS TIMESTAMP))) AS BIGINT)
         - CAST(floor(epoch(CAST(r.created_ts AS TIMESTAMP))) AS BIGINT) AS age_seconds
FROM tx t JOIN recipients r ON t.recipient_id = r.recipient_id
WHERE CAST(t.created_ts AS TIMESTAMP) < CAST(r.created_ts AS TIMESTAMP)
