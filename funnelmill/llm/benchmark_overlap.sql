WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded, lengths
    WHERE doc_id IS NOT NULL OR n = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows AS d JOIN windows AS b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
