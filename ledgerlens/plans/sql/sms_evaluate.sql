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
), prior AS (SELECT n_train_spam / n_train AS p FROM totals), scored_input AS (SELECT msg_id AS id, text, spam FROM split WHERE split = 'test'),
stok AS (
  SELECT id, unnest(list_filter(regexp_split_to_array(text, '[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) AS word FROM scored_input
), sums AS (
  SELECT id, count(*) AS known_tokens, sum(ln(spam_prob)) AS s, sum(ln(non_spam_prob)) AS ns
  FROM stok JOIN model USING (word) GROUP BY id
), scores AS (
  SELECT i.id, coalesce(known_tokens, 0) AS known_tokens,
         ln((SELECT p FROM prior)) + coalesce(s, 0) AS spam_score,
         ln(1 - (SELECT p FROM prior)) + coalesce(ns, 0) AS non_spam_score
  FROM scored_input i LEFT JOIN sums USING (id)
), pred AS (
  SELECT spam_score >= non_spam_score AS p, i.spam AS a FROM scores s JOIN scored_input i USING (id)
), c AS (
  SELECT count(*) AS n_test, count(*) FILTER (WHERE p AND a) AS true_positives,
         count(*) FILTER (WHERE NOT p AND a) AS false_negatives,
         count(*) FILTER (WHERE p AND NOT a) AS false_positives,
         count(*) FILTER (WHERE NOT p AND NOT a) AS true_negatives FROM pred
)
SELECT *, CASE WHEN true_positives + false_negatives > 0 THEN true_positives / (true_positives + false_negatives) END AS recall,
       CASE WHEN false_positives + true_negatives > 0 THEN false_positives / (false_positives + true_negatives) END AS false_positive_rate
FROM c
