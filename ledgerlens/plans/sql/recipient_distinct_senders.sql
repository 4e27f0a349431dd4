WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
)
SELECT a.transaction_id, a.recipient_id,
  (SELECT count(DISTINCT b.user_id) FROM tx b WHERE b.recipient_id IS NOT DISTINCT FROM a.recipient_id
      AND b.t < a.t) AS recipient_distinct_senders
FROM tx a
