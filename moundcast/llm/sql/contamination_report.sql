WITH texts AS (
  SELECT row_number() OVER (ORDER BY is_item, id, text) AS text_number, is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
words AS (
  SELECT * EXCLUDE (words), least(len(words), 13) AS width, unnest(words) AS word,
         generate_subscripts(words, 1) AS position
  FROM texts),
onward AS (
  SELECT *, list(word) OVER (
    PARTITION BY text_number ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
  FROM words),
wanted AS (SELECT id::VARCHAR AS item_id, width, phrase FROM onward WHERE is_item AND len(phrase) = width),
present AS (
  SELECT id, position, widths.width, phrase[:widths.width] AS phrase
  FROM onward, (SELECT DISTINCT width FROM wanted) AS widths WHERE NOT is_item),
hits AS (
  SELECT id, item_id, unnest(range(position, position + width)) AS word FROM present JOIN wanted USING (width, phrase))
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id) GROUP BY id, n_words
