-- Token counts per document under both tokenisers.
WITH tokenized AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS words,
        CASE WHEN regexp_full_match(text, '[\s\v]+') THEN []
            ELSE regexp_split_to_array(regexp_replace(lower(text), '[\s\v]+$', ''), '[\s\v]') END AS plain
    FROM documents
)
SELECT doc_id, len(plain)::INTEGER AS plain_count, len(words)::INTEGER AS word_count,
    len(list_distinct(words))::INTEGER AS distinct_words, words[1] AS first_word,
    len(list_filter(plain, lambda token: token = 'the'))::INTEGER AS target_count, target_count > 0 AS has_target
FROM tokenized
