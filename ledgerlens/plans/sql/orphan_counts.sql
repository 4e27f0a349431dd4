SELECT 'transfers.user_id not in app_users' AS "check", count(*) AS orphan_count
FROM transfers t LEFT JOIN (SELECT DISTINCT user_id FROM app_users) u ON t.user_id = u.user_id WHERE u.user_id IS NULL
UNION ALL
SELECT 'transfers.recipient_id not in recipients', count(*)
FROM transfers t LEFT JOIN (SELECT DISTINCT recipient_id FROM recipients) r ON t.recipient_id = r.recipient_id WHERE r.recipient_id IS NULL
UNION ALL
SELECT 'login_events.user_id not in app_users', count(*)
FROM login_events l LEFT JOIN (SELECT DISTINCT user_id FROM app_users) u ON l.user_id = u.user_id WHERE u.user_id IS NULL
