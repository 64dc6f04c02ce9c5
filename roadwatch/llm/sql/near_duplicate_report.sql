WITH RECURSIVE sets AS (
  SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM sets WHERE len(words) > 0
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
  SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
  GROUP BY x.doc_id, y.doc_id, x.n, y.n HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id
FROM documents d
