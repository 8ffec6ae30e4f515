-- How often each word occurs in each second.
WITH posts AS (
    SELECT post_id, posted_at, message ->> 'text' AS post_text
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM feed_posts)
    WHERE json_type(message, '$.text') = 'VARCHAR'
)
SELECT date_trunc('second', posted_at) AS second_start, word, count(*) AS occurrences
FROM (SELECT posted_at, unnest(string_split(post_text, ' ')) AS word FROM posts)
GROUP BY second_start, word
