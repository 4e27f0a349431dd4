WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
), lg AS (
  SELECT *, CAST(floor(epoch(CAST(login_ts AS TIMESTAMP))) AS BIGINT) AS lt FROM login_events
)
SELECT a.transaction_id, a.user_id,
  a.t - (SELECT max(l.lt) FROM lg l WHERE l.user_id = a.user_id AND l.login_success = 1 AND l.lt <= a.t) AS seconds_since_success_login
FROM tx a
