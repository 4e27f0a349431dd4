SELECT msg_id, coalesce(v1 = 'spam', false) AS spam,
       regexp_replace(lower(coalesce(v2, '')), '[!-/:-@\[-`{-~]', '', 'g') AS text
FROM sms_corpus
