WITH tokens AS (
    SELECT
        community.display_name AS community,
        unnest(regexp_extract_all(
            coalesce(nullif(selftext, ''), 'No text'), '[\pL\pN]+(?:[-./_][\pL\pN]+)*'
        )) AS word
    FROM forum_posts
),
counts AS (
    SELECT community, lower(word) AS word, count(*) AS occurrences
    FROM tokens
    WHERE NOT regexp_matches(word, '[-./_]') AND lower(word) NOT IN (SELECT word FROM stop_words)
      AND community IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    community,
    word,
    CAST(row_number() OVER commonest AS INTEGER) AS position,
    occurrences,
    occurrences / first(occurrences) OVER commonest AS weight
FROM counts
WINDOW commonest AS (PARTITION BY community ORDER BY occurrences DESC, word)
QUALIFY position <= 150
