WITH both_apps AS (
  SELECT recipient_id, user_id, created_ts, device_id FROM transfers
  UNION ALL SELECT recipient_id, user_id, created_ts, device_id FROM partner_transfers
), paid AS (
  SELECT DISTINCT recipient_id, user_id, CAST(floor(epoch(CAST(created_ts AS TIMESTAMP))) AS BIGINT) AS t
  FROM both_apps WHERE recipient_id IS NOT NULL AND user_id IS NOT NULL AND created_ts IS NOT NULL
), counted AS (
  SELECT s.recipient_id, s.t, count(DISTINCT p.user_id) AS n
  FROM (SELECT DISTINCT recipient_id, t FROM paid) s
  JOIN paid p ON p.recipient_id = s.recipient_id AND p.t BETWEEN s.t - 604799 AND s.t GROUP BY ALL
), peak AS (
  SELECT DISTINCT ON (recipient_id) recipient_id, n AS distinct_senders, t AS peak_epoch
  FROM counted WHERE n >= 10 ORDER BY recipient_id, n DESC, t
), members AS (
  SELECT DISTINCT k.recipient_id, p.user_id FROM peak k JOIN paid p
    ON p.recipient_id = k.recipient_id AND p.t BETWEEN k.peak_epoch - 604799 AND k.peak_epoch
), used AS (
  SELECT user_id, device_id FROM both_apps UNION SELECT user_id, device_id FROM login_events
), shared AS (
  SELECT m.recipient_id, u.device_id, count(*) AS device_senders FROM members m JOIN used u USING (user_id)
  WHERE u.device_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT recipient_id, distinct_senders, peak_epoch, device_id, coalesce(device_senders, 0) AS device_senders
FROM peak LEFT JOIN shared USING (recipient_id)
