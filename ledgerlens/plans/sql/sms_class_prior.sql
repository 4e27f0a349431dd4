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
), train AS (SELECT * FROM split WHERE split = 'train'),
tok AS (SELECT spam, unnest(string_split(text, ' ')) AS word FROM train),
totals AS (
  SELECT count(*) AS n_train, count(*) FILTER (WHERE spam) AS n_train_spam,
         (SELECT count(*) FROM tok WHERE spam) AS spam_tokens,
         (SELECT count(*) FROM tok WHERE NOT spam) AS non_spam_tokens
  FROM train
), counts AS (
  SELECT word, count(*) FILTER (WHERE spam) AS spam_count, count(*) FILTER (WHERE NOT spam) AS non_spam_count
  FROM tok GROUP BY word
), model AS (
  SELECT word, spam_count / (SELECT spam_tokens FROM totals) AS spam_prob,
         non_spam_count / (SELECT non_spam_tokens FROM totals) AS non_spam_prob
  FROM counts WHERE spam_count > 0 AND non_spam_count > 0
), prior AS (SELECT n_train_spam / n_train AS p FROM totals)
SELECT n_train, n_train_spam, n_train_spam / n_train AS prior, spam_tokens, non_spam_tokens FROM totals
