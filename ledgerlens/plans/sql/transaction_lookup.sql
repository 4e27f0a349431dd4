SELECT DISTINCT transaction_id, send_amount FROM transfers WHERE transaction_id = 'T000000000042'
