WITH bodies AS (SELECT *, coalesce(nullif(selftext, ''), 'No text') AS body FROM forum_posts)
SELECT
    post_id,
    fetched_at,
    coalesce(array_to_string(list_filter(
        regexp_extract_all(body, '[\pL\pN]+(?:[-./_][\pL\pN]+)*'),
        lambda w: regexp_full_match(w, '[\pL\pN]+')
    ), ' '), '') AS tokens
FROM bodies
