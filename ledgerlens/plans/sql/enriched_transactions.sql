WITH tx AS (SELECT DISTINCT * FROM transfers)
SELECT t.*, u.signup_ts, u.residence_country, u.birth_year, u.kyc_level, u.kyc_verified_ts,
       u.signup_channel, u.phone_country, r.created_ts AS recipient_created_ts, r.receive_country,
       r.payout_method AS recipient_payout_method, r.account_masked
FROM tx t JOIN app_users u ON t.user_id = u.user_id JOIN recipients r ON t.recipient_id = r.recipient_id
