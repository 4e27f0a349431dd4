SELECT 'table_row_counts' AS family, table_name AS "check", CAST(NULL AS VARCHAR) AS value, row_count AS count FROM (
SELECT 'app_users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'recipients', count(*) FROM recipients
UNION ALL SELECT 'login_events', count(*) FROM login_events
UNION ALL SELECT 'transfers', count(*) FROM transfers
)
UNION ALL
SELECT 'duplicate_keys', "check", key, count FROM (
SELECT 'app_users.user_id' AS "check", user_id AS key, count(*) AS count FROM app_users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'recipients.recipient_id', recipient_id, count(*) FROM recipients GROUP BY recipient_id HAVING count(*) > 1
UNION ALL
SELECT 'transfers.transaction_id', transaction_id, count(*) FROM transfers GROUP BY transaction_id HAVING count(*) > 1
)
UNION ALL
SELECT 'null_counts', table_name || '.' || column_name, CAST(NULL AS VARCHAR), null_count FROM (
SELECT 'app_users' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT unnest(['user_id', 'signup_ts', 'residence_country', 'kyc_level']) AS c,
         unnest([count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE signup_ts IS NULL),
                 count(*) FILTER (WHERE residence_country IS NULL), count(*) FILTER (WHERE kyc_level IS NULL)]) AS n
  FROM app_users)
UNION ALL
SELECT 'recipients', c, n FROM (
  SELECT unnest(['recipient_id', 'created_ts', 'receive_country']) AS c,
         unnest([count(*) FILTER (WHERE recipient_id IS NULL), count(*) FILTER (WHERE created_ts IS NULL),
                 count(*) FILTER (WHERE receive_country IS NULL)]) AS n
  FROM recipients)
UNION ALL
SELECT 'login_events', c, n FROM (
  SELECT unnest(['user_id', 'login_ts', 'device_id', 'ip_address']) AS c,
         unnest([count(*) FILTER (WHERE user_id IS NULL), count(*) FILTER (WHERE login_ts IS NULL),
                 count(*) FILTER (WHERE device_id IS NULL), count(*) FILTER (WHERE ip_address IS NULL)]) AS n
  FROM login_events)
UNION ALL
SELECT 'transfers', c, n FROM (
  SELECT unnest(['transaction_id', 'user_id', 'recipient_id', 'send_amount', 'fx_rate', 'status']) AS c,
         unnest([count(*) FILTER (WHERE transaction_id IS NULL), count(*) FILTER (WHERE user_id IS NULL),
                 count(*) FILTER (WHERE recipient_id IS NULL), count(*) FILTER (WHERE send_amount IS NULL),
                 count(*) FILTER (WHERE fx_rate IS NULL), count(*) FILTER (WHERE status IS NULL)]) AS n
  FROM transfers)
)
UNION ALL
SELECT 'orphan_counts', "check", CAST(NULL AS VARCHAR), orphan_count FROM (
SELECT 'transfers.user_id not in app_users' AS "check", count(*) AS orphan_count
FROM transfers t LEFT JOIN (SELECT DISTINCT user_id FROM app_users) u ON t.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL
SELECT 'transfers.recipient_id not in recipients', count(*)
FROM transfers t LEFT JOIN (SELECT DISTINCT recipient_id FROM recipients) r ON t.recipient_id = r.recipient_id WHERE r.recipient_id IS NULL
UNION ALL
SELECT 'login_events.user_id not in app_users', count(*)
FROM login_events l LEFT JOIN (SELECT DISTINCT user_id FROM app_users) u ON l.user_id = u.user_id WHERE u.user_id IS NULL
)
UNION ALL
SELECT 'category_profiles', column_name, value, count FROM (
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
)
UNION ALL
SELECT 'range_rule_counts', "check", CAST(NULL AS VARCHAR), count FROM (
SELECT 'send_amount <= 0' AS "check", count(*) FILTER (WHERE send_amount <= 0) AS count FROM transfers
UNION ALL SELECT 'receive_amount <= 0', count(*) FILTER (WHERE receive_amount <= 0) FROM transfers
UNION ALL SELECT 'fx_rate <= 0', count(*) FILTER (WHERE fx_rate <= 0) FROM transfers
UNION ALL SELECT 'fee_amount < 0', count(*) FILTER (WHERE fee_amount < 0) FROM transfers
UNION ALL SELECT 'birth_year out of plausible range',
  count(*) FILTER (WHERE birth_year < 1930 OR birth_year > extract(year FROM current_date) - 13) FROM app_users
)
UNION ALL
SELECT 'time_order_counts', "check", CAST(NULL AS VARCHAR), count FROM (
SELECT 'kyc_verified_ts before signup_ts' AS "check",
  count(*) FILTER (WHERE CAST(kyc_verified_ts AS TIMESTAMP) < CAST(signup_ts AS TIMESTAMP)) AS count FROM app_users
UNION ALL
SELECT 'transaction before user signup', count(*) FILTER (WHERE CAST(t.created_ts AS TIMESTAMP) < CAST(u.signup_ts AS TIMESTAMP))
FROM transfers t JOIN app_users u ON t.user_id = u.user_id
UNION ALL
SELECT 'transaction before recipient created', count(*) FILTER (WHERE CAST(t.created_ts AS TIMESTAMP) < CAST(r.created_ts AS TIMESTAMP))
FROM transfers t JOIN recipients r ON t.recipient_id = r.recipient_id
)
UNION ALL
SELECT 'status_consistency_counts', "check", CAST(NULL AS VARCHAR), count FROM (
SELECT 'completed txn with decline_reason set' AS "check",
  count(*) FILTER (WHERE status = 'completed' AND decline_reason IS NOT NULL) AS count FROM transfers
UNION ALL
SELECT 'failed txn with no decline_reason', count(*) FILTER (WHERE status = 'failed' AND decline_reason IS NULL) FROM transfers
)
