WITH msg AS (
  SELECT msg_id, coalesce(v1 = 'spam', false) AS spam,
         regexp_replace(lower(coalesce(v2, '')), '[!-/:-@\[-`{-~]', '', 'g') AS text
  FROM sms_corpus
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(msg_id AS VARCHAR)), msg_id) AS shuffle_rank,
         count(*) OVER () AS n
  FROM msg
), split AS (
  SELECT *, CASE WHEN shuffle_rank <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split FROM ranked
)
SELECT spam, CAST(example_rank AS INTEGER) AS example_rank, msg_id, text FROM (
  SELECT spam, row_number() OVER (PARTITION BY spam ORDER BY shuffle_rank) AS example_rank, msg_id, text FROM split
) WHERE example_rank <= 5
