WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
tokens AS (
    SELECT community, unnest(regexp_extract_all(text, '[\pL\pN]+(?:[-./_][\pL\pN]+)*')) AS word
    FROM (SELECT community.display_name AS community, unnest([title, selftext]) AS text FROM latest)
),
counts AS (
    SELECT community, lower(word) AS word, count(*) AS occurrences
    FROM tokens
    WHERE NOT regexp_matches(word, '[-./_]') AND lower(word) NOT IN (SELECT word FROM stop_words)
      AND community IS NOT NULL
    GROUP BY 1, 2
),
scored AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY word) AS communities,
        round(occurrences * ln(count(DISTINCT community) OVER () / communities), 6) AS score
    FROM counts
)
SELECT community, CAST(row_number() OVER best AS INTEGER) AS position, * EXCLUDE (community)
FROM scored
WHERE score > 0
WINDOW best AS (PARTITION BY community ORDER BY score DESC, word)
QUALIFY position <= 10
