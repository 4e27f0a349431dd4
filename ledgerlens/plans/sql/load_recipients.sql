SELECT recipient_id, created_ts, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS created_epoch,
       receive_country, payout_method, account_masked
FROM recipients
