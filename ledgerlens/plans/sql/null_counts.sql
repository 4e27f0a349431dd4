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
