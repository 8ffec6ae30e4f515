-- How often each term occurs in the visible texts, anywhere and between word boundaries.
WITH without_markup AS (
    SELECT job_id, regexp_replace(
        job_description, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!][^>]*>', ' ', 'g'
    ) AS stripped
    FROM job_details
),
visible AS MATERIALIZED (
    SELECT job_id,
        -- Decodes numeric entities and the named ones that adverts commonly use.
        array_to_string(list_transform(regexp_extract_all(stripped, '&#?\w+;|[^&]+|&'), lambda piece: CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INTEGER)
            WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INTEGER)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160), '&pound;': '£',
                '&eacute;': 'é', '&ndash;': '–'
            }[piece], piece)
        END), '') AS text
    FROM without_markup
),
-- Every character outside words is put between two marks, so a marked term can match only between word boundaries.
texts AS MATERIALIZED (
    SELECT regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g') AS plain,
        chr(2) || regexp_replace(plain, '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g') || chr(1) AS marked
    FROM visible
),
terms AS MATERIALIZED (
    SELECT skill, term, regexp_replace(lower(term), '[\s\pZ]+', ' ', 'g') AS needle,
        chr(2) || regexp_replace(needle, '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g') || chr(1) AS marked_needle
    FROM skill_terms
)
SELECT skill, term, coalesce(sum(len(string_split(plain, needle)) - 1), 0) AS occurrences,
    count(plain) AS substring_postings, count(*) FILTER (contains(marked, marked_needle)) AS word_postings
FROM terms LEFT JOIN texts ON needle != '' AND contains(plain, needle)
GROUP BY skill, term
