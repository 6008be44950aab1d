WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM worded JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND d.kind = 'document' AND i.kind = 'item'
)
SELECT id AS doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE kind = 'document'
GROUP BY id
