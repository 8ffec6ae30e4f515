-- Pairs of neighbouring terms after removing function words.
WITH content AS (
    SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[^\s\v]+'), lambda term: term NOT IN (
        'a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on', 'that', 'the',
        'this', 'to', 'was', 'with'
    )) AS kept
    FROM documents
)
SELECT doc_id, len(kept)::INTEGER AS kept_count,
    list_transform(list_zip(kept, kept[2:], true), lambda pair: pair[1] || ' ' || pair[2]) AS bigrams
FROM content
