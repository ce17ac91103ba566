WITH fields AS (
    SELECT row_number() OVER () AS row_no, 'title' AS field, title AS text FROM forum_posts
    UNION ALL
    SELECT row_number() OVER (), 'body', coalesce(nullif(selftext, ''), 'No text') FROM forum_posts
),
tokens AS (
    SELECT row_no, field, unnest(regexp_extract_all(text, '[\pL\pN]+(?:[-./_][\pL\pN]+)*')) AS word
    FROM fields
),
words AS (
    SELECT * FROM tokens
    WHERE NOT regexp_matches(word, '[-./_]') AND lower(word) NOT IN (SELECT word FROM stop_words)
),
communities AS (
    SELECT community.display_name AS name, avg(score) AS mean, count(*) AS posts
    FROM forum_posts WHERE name IS NOT NULL GROUP BY name
)
SELECT 'mean_upvotes' AS section, CAST(NULL AS VARCHAR) AS label, avg(score) AS value
FROM forum_posts
UNION ALL
SELECT 'community_mean_upvotes', name, mean FROM communities
UNION ALL
SELECT 'community_posts', name, posts FROM communities
UNION ALL
SELECT field || '_words', word, count(*) FROM words GROUP BY field, word
QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, word) <= 20
UNION ALL
SELECT 'word_weights', lower(word), count(*) / max(count(*)) OVER ()
FROM words WHERE field = 'body' GROUP BY lower(word)
QUALIFY row_number() OVER (ORDER BY count(*) DESC, lower(word)) <= 150
