SELECT (SELECT count(*) FROM transfers) AS transfer_rows, j.n AS joined_rows, (SELECT count(*) FROM transfers) = j.n AS preserved
FROM (SELECT count(*) AS n FROM transfers t JOIN app_users u ON t.user_id = u.user_id
      JOIN recipients r ON t.recipient_id = r.recipient_id) j
