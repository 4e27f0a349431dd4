SELECT 'send_amount <= 0' AS "check", count(*) FILTER (WHERE send_amount <= 0) AS count FROM transfers
UNION ALL SELECT 'receive_amount <= 0', count(*) FILTER (WHERE receive_amount <= 0) FROM transfers
UNION ALL SELECT 'fx_rate <= 0', count(*) FILTER (WHERE fx_rate <= 0) FROM transfers
UNION ALL SELECT 'fee_amount < 0', count(*) FILTER (WHERE fee_amount < 0) FROM transfers
UNION ALL SELECT 'birth_year out of plausible range',
  count(*) FILTER (WHERE birth_year < 1930 OR birth_year > extract(year FROM current_date) - 13) FROM app_users
