-- The ten most frequent hashtags of each 20-second window, sliding by 10 seconds.
WITH posts AS (
    SELECT post_id, posted_at, message ->> 'text' AS post_text
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM feed_posts)
    WHERE json_type(message, '$.text') = 'VARCHAR'
),
tags AS (
    SELECT lower(piece) AS hashtag,
        to_timestamp(10 * floor(epoch(posted_at) / 10) - unnest([0, 10])) AS window_start
    FROM (SELECT posted_at, unnest(string_split(post_text, ' ')) AS piece FROM posts)
    WHERE starts_with(piece, '#')
)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag)::INTEGER AS place,
    hashtag, count(*) AS occurrences
FROM tags
GROUP BY window_start, hashtag
QUALIFY place <= 10
