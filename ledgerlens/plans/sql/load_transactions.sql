SELECT transaction_id, user_id, recipient_id, created_ts,
       CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS created_epoch,
       strftime(CAST(created_ts AS TIMESTAMP), '%Y-%m-%d') AS created_date,
       CAST(hour(CAST(created_ts AS TIMESTAMP)) AS INTEGER) AS created_hour,
       send_amount, send_currency, receive_amount, receive_currency, fx_rate, fee_amount,
       payment_method, payout_method, device_id, ip_address, split_part(ip_address, '.', 1) AS ip_country,
       status, decline_reason
FROM (SELECT DISTINCT * FROM transfers)
