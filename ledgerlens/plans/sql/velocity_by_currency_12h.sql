WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
), gbp AS (
  SELECT tx.*, send_amount * (
    SELECT max_by(r.rate_to_gbp, r.rate_date) FROM fx_rates r
    WHERE r.rate_to_gbp IS NOT NULL AND r.currency = upper(trim(tx.send_currency))
      AND CAST(r.rate_date AS DATE) <= CAST(CAST(tx.created_ts AS TIMESTAMP) AS DATE)) AS amount_gbp
  FROM tx
)
SELECT a.transaction_id, a.user_id, a.created_ts, a.send_amount, a.send_currency, a.amount_gbp AS send_amount_gbp,
       (SELECT sum(b.amount_gbp) FROM gbp b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
          AND b.t BETWEEN a.t - 43200 AND a.t - 1) AS amount_sent_gbp_prior_12h
FROM gbp a
