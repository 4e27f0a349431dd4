WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t,
         split_part(ip_address, '.', 1) AS ip_country FROM transfers
), first10 AS (SELECT * FROM tx ORDER BY t ASC NULLS LAST, transaction_id LIMIT 10),
lg AS (
  SELECT *, CAST(floor(epoch(CAST(login_ts AS TIMESTAMP))) AS BIGINT) AS lt,
         split_part(ip_address, '.', 1) AS ip_country FROM login_events
  WHERE user_id IS NOT NULL AND login_ts IS NOT NULL
), latest AS (
  SELECT a.transaction_id, max(l.lt) AS lt FROM first10 a JOIN lg l
    ON l.user_id = a.user_id AND l.lt <= a.t GROUP BY a.transaction_id
), pick AS (
  SELECT x.transaction_id, l.ip_country, l.login_ts,
         row_number() OVER (PARTITION BY x.transaction_id ORDER BY l.ip_country DESC NULLS LAST, l.login_ts DESC) AS rn
  FROM latest x JOIN first10 a USING (transaction_id) JOIN lg l ON l.user_id = a.user_id AND l.lt = x.lt
)
SELECT a.transaction_id, a.ip_country AS txn_ip_country, p.ip_country AS last_login_ip_country,
       p.login_ts AS last_login_ts, (a.ip_country IS DISTINCT FROM p.ip_country) AS ip_country_mismatch
FROM first10 a LEFT JOIN (SELECT * FROM pick WHERE rn = 1) p USING (transaction_id)
ORDER BY a.t ASC NULLS LAST, a.transaction_id
