WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
), p AS (
  SELECT a.transaction_id, a.user_id, a.send_amount,
    (SELECT avg(b.send_amount) FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.t < a.t) AS prior_avg_amount
  FROM tx a
)
SELECT *, CASE WHEN prior_avg_amount <> 0 THEN send_amount / prior_avg_amount END AS amount_vs_prior_avg FROM p
