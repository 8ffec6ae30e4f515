-- Counts and TF-IDF weights over the most frequent terms that two or more documents share.
WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^\s\v]+')) AS term FROM documents)
    GROUP BY doc_id, term
),
vocabulary AS (
    SELECT term, count(*) AS doc_frequency,
        row_number() OVER (ORDER BY sum(term_count) DESC, term)::INTEGER - 1 AS term_index
    FROM counts
    GROUP BY term
    HAVING count(*) >= 2
    QUALIFY term_index < 262144
)
SELECT doc_id, term, term_index, term_count, doc_frequency,
    term_count * ln(((SELECT count(*) FROM documents) + 1) / (doc_frequency + 1)) AS weight
FROM counts JOIN vocabulary USING (term)
