SELECT user_id, login_ts, CAST(floor(epoch(CAST(login_ts AS TIMESTAMP))) AS BIGINT) AS login_epoch,
       device_id, ip_address, split_part(ip_address, '.', 1) AS ip_country, os, login_success, auth_method
FROM login_events
