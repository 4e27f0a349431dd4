-- Senders connected by devices: everyone each sender reaches, step by step.
WITH RECURSIVE used AS (
  SELECT user_id, device_id FROM transfers
  UNION SELECT user_id, device_id FROM partner_transfers
  UNION SELECT user_id, device_id FROM login_events),
links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other FROM used a JOIN used b USING (device_id)
  WHERE a.user_id <> b.user_id),
reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM used WHERE user_id IS NOT NULL
  UNION SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
