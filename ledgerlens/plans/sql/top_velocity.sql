WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
), v AS (
SELECT a.transaction_id, a.user_id, a.created_ts, a.send_amount, a.t,
  (SELECT count(*) FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
      AND b.t BETWEEN a.t - 43200 AND a.t - 1) AS txns_prior_12h,
  (SELECT sum(b.send_amount) FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
      AND b.t BETWEEN a.t - 43200 AND a.t - 1) AS amount_sent_prior_12h
FROM tx a)
SELECT transaction_id, user_id, created_ts, send_amount, txns_prior_12h, amount_sent_prior_12h
FROM v ORDER BY txns_prior_12h DESC, t ASC NULLS LAST, transaction_id LIMIT 10
