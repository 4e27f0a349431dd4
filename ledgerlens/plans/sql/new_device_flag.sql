WITH tx AS (
  SELECT DISTINCT *, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t FROM transfers
)
SELECT a.transaction_id, a.user_id, a.device_id,
  CASE WHEN a.device_id IS NULL THEN NULL ELSE NOT EXISTS (
    SELECT 1 FROM tx b WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.device_id = a.device_id AND b.t < a.t) END AS is_new_device
FROM tx a
