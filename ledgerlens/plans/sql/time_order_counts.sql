SELECT 'kyc_verified_ts before signup_ts' AS "check",
  count(*) FILTER (WHERE CAST(kyc_verified_ts AS TIMESTAMP) < CAST(signup_ts AS TIMESTAMP)) AS count FROM app_users
UNION ALL
SELECT 'transaction before user signup', count(*) FILTER (WHERE CAST(t.created_ts AS TIMESTAMP) < CAST(u.signup_ts AS TIMESTAMP))
FROM transfers t JOIN app_users u ON t.user_id = u.user_id
UNION ALL
SELECT 'transaction before recipient created', count(*) FILTER (WHERE CAST(t.created_ts AS TIMESTAMP) < CAST(r.created_ts AS TIMESTAMP))
FROM transfers t JOIN recipients r ON t.recipient_id = r.recipient_id
