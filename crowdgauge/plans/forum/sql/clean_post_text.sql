WITH stop AS (SELECT coalesce(list(word), []) AS listed FROM stop_words),
tokens AS (
    SELECT
        post_id,
        fetched_at,
        regexp_extract_all(title, '[\pL\pN]+(?:[-./_][\pL\pN]+)*') AS title_words,
        regexp_extract_all(coalesce(nullif(selftext, ''), 'No text'),
            '[\pL\pN]+(?:[-./_][\pL\pN]+)*')
            AS body_words
    FROM forum_posts
)
SELECT
    post_id,
    fetched_at,
    coalesce(array_to_string(list_filter(
        COLUMNS('_words$'),
        lambda w: NOT regexp_matches(w, '[-./_]') AND NOT list_contains(listed, lower(w))
    ), ' '), '')
FROM (SELECT *, (SELECT listed FROM stop) AS listed FROM tokens)
