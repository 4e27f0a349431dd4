-- Five-fold cross-validation of the word-rate spam filter: each fold is scored with
-- word rates counted over the other four.
WITH messages AS (
  SELECT msg_id, v1 IS NOT DISTINCT FROM 'spam' AS spam,
         regexp_replace(lower(coalesce(v2, '')), '[!-/:-@\[-`{-~]', '', 'g') AS text
  FROM sms_corpus),
folded AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || text), 1, 8)) AS BIGINT) % 5 AS fold FROM messages),
folds AS (SELECT CAST(range AS INT) AS fold FROM range(5)),
train AS (
  SELECT folds.fold, msg_id, spam, string_split(text, ' ') AS words
  FROM folds JOIN folded ON folded.fold <> folds.fold),
totals AS (
  SELECT fold, count(*) AS n_train, avg(CAST(spam AS INT)) AS prior,
         sum(len(words)) FILTER (spam) AS spam_tokens, sum(len(words)) FILTER (NOT spam) AS other_tokens
  FROM train GROUP BY fold),
rates AS (
  SELECT fold, word, count(*) FILTER (spam) / any_value(spam_tokens) AS spam_prob,
         count(*) FILTER (NOT spam) / any_value(other_tokens) AS other_prob
  FROM (SELECT fold, spam, unnest(words) AS word FROM train) JOIN totals USING (fold)
  GROUP BY fold, word HAVING count(*) FILTER (spam) > 0 AND count(*) FILTER (NOT spam) > 0),
tokens AS (
  SELECT fold, msg_id, unnest(regexp_split_to_array(text, '[\s\x0B\x1C-\x1F\x{85}\x{A0}]+')) AS word FROM folded),
sums AS (
  SELECT msg_id, sum(ln(spam_prob)) AS spam_sum, sum(ln(other_prob)) AS other_sum
  FROM tokens JOIN rates USING (fold, word) WHERE word <> '' GROUP BY msg_id),
scored AS (
  SELECT fold, spam, ln(prior) + coalesce(spam_sum, 0) >= ln(1 - prior) + coalesce(other_sum, 0) AS predicted
  FROM folded JOIN totals USING (fold) LEFT JOIN sums USING (msg_id)),
counts AS (
  SELECT fold, count(*) AS n_test, count(*) FILTER (predicted AND spam) AS tp,
         count(*) FILTER (NOT predicted AND spam) AS fn, count(*) FILTER (predicted AND NOT spam) AS fp,
         count(*) FILTER (NOT predicted AND NOT spam) AS tn
  FROM scored GROUP BY fold)
SELECT fold, n_train, coalesce(n_test, 0) AS n_test, coalesce(tp, 0) AS true_positives,
       coalesce(fn, 0) AS false_negatives, coalesce(fp, 0) AS false_positives, coalesce(tn, 0) AS true_negatives,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM totals LEFT JOIN counts USING (fold)
