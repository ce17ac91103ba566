WITH bodies AS (
    SELECT
        *,
        coalesce(nullif(selftext, ''), 'No text') AS body,
        (SELECT coalesce(list(word), []) FROM stop_words) AS listed
    FROM forum_posts
)
SELECT
    post_id,
    fetched_at,
    coalesce(array_to_string(list_filter(
        regexp_extract_all(body, '[\pL\pN]+(?:[-./_][\pL\pN]+)*'),
        lambda w: NOT list_contains(listed, lower(w))
    ), ' '), '') AS tokens
FROM bodies
