WITH tx AS (SELECT DISTINCT * FROM transfers), f AS (
  SELECT transaction_id, user_id, recipient_id,
         NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = tx.user_id) AS missing_user,
         NOT EXISTS (SELECT 1 FROM recipients r WHERE r.recipient_id = tx.recipient_id) AS missing_recipient
  FROM tx)
SELECT * FROM f WHERE missing_user OR missing_recipient
