WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
)
SELECT a.transaction_id, a.user_id,
  (SELECT count(*) FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
      AND b.t BETWEEN a.t - 3600 AND a.t - 1) AS txns_prior_1h,
  (SELECT sum(b.send_amount) FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
      AND b.t BETWEEN a.t - 3600 AND a.t - 1) AS amount_sent_prior_1h
FROM tx a
