SELECT 'completed txn with decline_reason set' AS "check",
  count(*) FILTER (WHERE status = 'completed' AND decline_reason IS NOT NULL) AS count FROM transfers
UNION ALL
SELECT 'failed txn with no decline_reason', count(*) FILTER (WHERE status = 'failed' AND decline_reason IS NULL) FROM transfers
