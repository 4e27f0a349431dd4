SELECT 'users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'recipients', count(*) FROM recipients
UNION ALL SELECT 'login_events', count(*) FROM login_events
UNION ALL SELECT 'transactions', count(DISTINCT transaction_id) FROM transfers
