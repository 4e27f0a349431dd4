WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
), lg AS (
  SELECT *, CAST(floor(epoch(CAST(login_ts AS TIMESTAMP))) AS BIGINT) AS lt FROM login_events
)
SELECT a.transaction_id, a.user_id,
  (SELECT count(*) FROM lg l WHERE l.user_id = a.user_id AND l.login_success = 0
      AND l.lt BETWEEN a.t - 3600 AND a.t - 1) AS failed_logins_prior_1h
FROM tx a
