WITH tx AS (
  SELECT DISTINCT transaction_id, strftime(CAST(created_ts AS TIMESTAMP), '%Y-%m-%d') AS created_date, send_currency
  FROM transfers
), lb AS (SELECT DISTINCT transaction_id, is_fraud FROM fraud_labels WHERE is_fraud IS NOT NULL)
SELECT created_date, send_currency, count(*) AS transactions, count(lb.is_fraud) AS labelled,
       count(*) FILTER (WHERE lb.is_fraud = 1) AS frauds,
       CASE WHEN count(lb.is_fraud) > 0 THEN (count(*) FILTER (WHERE lb.is_fraud = 1)) / count(lb.is_fraud) END AS fraud_share
FROM tx LEFT JOIN lb USING (transaction_id)
GROUP BY created_date, send_currency
