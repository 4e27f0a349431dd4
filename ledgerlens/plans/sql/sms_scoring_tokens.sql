WITH msg AS (
  SELECT msg_id, regexp_replace(lower(coalesce(v2, '')), '[!-/:-@\[-`{-~]', '', 'g') AS text FROM sms_corpus
), toks AS (
  SELECT msg_id, list_filter(regexp_split_to_array(text, '[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS l FROM msg
)
SELECT msg_id, CAST(i - 1 AS INTEGER) AS position, l[i] AS token FROM toks, range(1, len(l) + 1) r(i)
