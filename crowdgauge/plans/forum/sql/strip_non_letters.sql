SELECT
    post_id,
    fetched_at,
    regexp_replace(title, '[^a-zA-Z#]', ' ', 'g') AS title_letters,
    regexp_replace(coalesce(nullif(selftext, ''), 'No text'), '[^a-zA-Z#]', ' ', 'g')
        AS body_letters
FROM forum_posts
