WITH texts AS (
  SELECT *, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text, true AS is_document FROM documents
        UNION ALL BY NAME SELECT item_id, text, false AS is_document FROM benchmark)
), windows AS (
  SELECT item_id, least(len(words), 13) AS width,
         unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
  FROM texts WHERE NOT is_document AND len(words) > 0
), runs AS (
  SELECT doc_id, unnest(range(len(words))) AS place,
         unnest([words[i + 1:i + width] FOR i IN range(len(words))]) AS run
  FROM texts, (SELECT DISTINCT width FROM windows) WHERE is_document
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
  FROM (SELECT *, unnest(range(place, place + width)) AS word FROM runs JOIN windows USING (run))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE is_document
