-- The words of each document that lie in a ten-word window of a benchmark item, and the items found.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, width, words[start:start + width - 1] AS members
    FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts (start)
),
candidates AS (
    SELECT doc_id, unnest(
        list_transform(range(1, len(words) - width + 2), lambda i: {start: i, members: words[i:i + width - 1]}),
        max_depth := 2
    )
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no FROM candidates NATURAL JOIN windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
