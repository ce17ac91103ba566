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
counts AS (
    SELECT lower(word) AS word, count(*) AS occurrences FROM words WHERE field = 'body' GROUP BY 1
)
SELECT
    CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS position,
    *,
    occurrences / max(occurrences) OVER () AS weight
FROM counts
QUALIFY position <= 150
