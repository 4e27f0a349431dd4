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
), prior AS (SELECT n_train_spam / n_train AS p FROM totals), probe AS (
  SELECT probe_id, list_filter(regexp_split_to_array(regexp_replace(lower(text), '[!-/:-@\[-`{-~]', '', 'g'), '[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS l
  FROM probe_messages
), ptok AS (
  SELECT probe_id, CAST(i - 1 AS INTEGER) AS token_position, l[i] AS word FROM probe, range(1, len(l) + 1) r(i)
), known AS (
  SELECT p.probe_id, p.token_position, p.word, m.spam_prob, m.non_spam_prob FROM ptok p JOIN model m USING (word)
), scores AS (
  SELECT pr.probe_id, ln((SELECT p FROM prior)) + coalesce(sum(ln(k.spam_prob)), 0) AS spam_score,
         ln(1 - (SELECT p FROM prior)) + coalesce(sum(ln(k.non_spam_prob)), 0) AS non_spam_score
  FROM probe pr LEFT JOIN known k USING (probe_id) GROUP BY pr.probe_id
)
SELECT s.probe_id, k.token_position, k.word, k.spam_prob, k.non_spam_prob, k.spam_prob / k.non_spam_prob AS ratio,
       s.spam_score, s.non_spam_score, s.spam_score >= s.non_spam_score AS predicted_spam
FROM scores s LEFT JOIN known k USING (probe_id)
