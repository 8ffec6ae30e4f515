-- The skills that each advert's visible text names.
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
marked_texts AS MATERIALIZED (
    SELECT job_id, regexp_replace(
        regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g'), '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g'
    ) AS text
    FROM visible
),
marked_terms AS MATERIALIZED (
    SELECT skill, regexp_replace(lower(term), '[^\pL\pN_]', chr(1) || '\0' || chr(2), 'g') AS term FROM skill_terms
),
advert_skills AS (
    SELECT DISTINCT job_id, skill
    FROM marked_texts
    JOIN marked_terms ON contains(chr(2) || text || chr(1), chr(2) || term || chr(1))
)
SELECT job_id,
    coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL), []) AS skills,
    coalesce(string_agg(skill, ', ' ORDER BY skill), '') AS skills_list,
    count(skill)::INTEGER AS skill_count
FROM job_details LEFT JOIN advert_skills USING (job_id)
GROUP BY job_id
