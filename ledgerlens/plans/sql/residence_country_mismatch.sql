WITH tx AS (SELECT DISTINCT *, split_part(ip_address, '.', 1) AS ip_country FROM transfers)
SELECT t.transaction_id, t.ip_country, u.residence_country,
       t.ip_country IS DISTINCT FROM u.residence_country AS residence_mismatch
FROM tx t LEFT JOIN app_users u ON t.user_id = u.user_id
