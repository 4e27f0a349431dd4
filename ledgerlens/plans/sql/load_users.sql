SELECT user_id, signup_ts, CAST(floor(epoch(CAST(signup_ts AS TIMESTAMP))) AS BIGINT) AS signup_epoch,
       residence_country, birth_year, kyc_level, kyc_verified_ts, signup_channel, phone_country
FROM app_users
