WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), in_common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS (
    SELECT c.doc_id, other_id
    FROM in_common AS c JOIN sizes AS a ON a.doc_id = c.doc_id JOIN sizes AS b ON b.doc_id = other_id
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other_id FROM reached AS r JOIN links AS l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
