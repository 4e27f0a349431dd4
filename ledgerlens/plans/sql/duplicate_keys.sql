SELECT 'app_users.user_id' AS "check", user_id AS key, count(*) AS count FROM app_users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'recipients.recipient_id', recipient_id, count(*) FROM recipients GROUP BY recipient_id HAVING count(*) > 1
UNION ALL
SELECT 'transfers.transaction_id', transaction_id, count(*) FROM transfers GROUP BY transaction_id HAVING count(*) > 1
