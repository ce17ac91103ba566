WITH latest AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
pieces AS (
    SELECT post_id, unnest(p) AS word, generate_subscripts(p, 1) AS place
    FROM (
        SELECT post_id, regexp_extract_all(selftext, '[\pL\pN]+(?:[-./_][\pL\pN]+)*|[^\pL\pN]+')
            AS p
        FROM latest
    )
),
words AS (
    SELECT post_id, place, lower(word) AS word FROM pieces
    WHERE regexp_full_match(word, '[\pL\pN]+') AND lower(word) NOT IN (SELECT word FROM stop_words)
),
pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS occurrences
    FROM pieces gap
    JOIN words a ON a.post_id = gap.post_id AND a.place = gap.place - 1
    JOIN words b ON b.post_id = gap.post_id AND b.place = gap.place + 1
    WHERE gap.word = ' '
    GROUP BY ALL
)
SELECT
    *,
    occurrences * sum(occurrences) OVER () / sum(occurrences) OVER (PARTITION BY first_word)
        / sum(occurrences) OVER (PARTITION BY second_word) AS lift
FROM pairs
QUALIFY occurrences >= 5
