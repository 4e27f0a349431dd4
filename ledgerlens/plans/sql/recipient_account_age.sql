WITH tx AS (SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers)
SELECT a.transaction_id, a.recipient_id,
       a.t - CAST(floor(epoch(CAST(r.created_ts AS TIMESTAMP))) AS BIGINT) AS recipient_age_seconds
FROM tx a LEFT JOIN recipients r ON a.recipient_id = r.recipient_id
