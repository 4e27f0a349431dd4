SELECT 'app_users.kyc_level' AS column_name, kyc_level AS value, count(*) AS count FROM app_users GROUP BY 2
UNION ALL SELECT 'app_users.signup_channel', signup_channel, count(*) FROM app_users GROUP BY 2
UNION ALL SELECT 'recipients.payout_method', payout_method, count(*) FROM recipients GROUP BY 2
UNION ALL SELECT 'login_events.os', os, count(*) FROM login_events GROUP BY 2
UNION ALL SELECT 'login_events.auth_method', auth_method, count(*) FROM login_events GROUP BY 2
UNION ALL SELECT 'login_events.login_success', CAST(login_success AS VARCHAR), count(*) FROM login_events GROUP BY 2
UNION ALL SELECT 'transfers.status', status, count(*) FROM transfers GROUP BY 2
UNION ALL SELECT 'transfers.decline_reason', decline_reason, count(*) FROM transfers GROUP BY 2
UNION ALL SELECT 'transfers.payment_method', payment_method, count(*) FROM transfers GROUP BY 2
UNION ALL SELECT 'transfers.payout_method', payout_method, count(*) FROM transfers GROUP BY 2
UNION ALL SELECT 'transfers.send_currency', send_currency, count(*) FROM transfers GROUP BY 2
UNION ALL SELECT 'transfers.receive_currency', receive_currency, count(*) FROM transfers GROUP BY 2
