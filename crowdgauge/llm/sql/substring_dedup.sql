WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 20 <= n AND doc_id IS NOT NULL
        THEN string_agg(word, ' ') OVER ahead
    END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT *, passage IS NOT NULL AND rank() OVER same > 1 AS is_repeat
    FROM windows
    WINDOW same AS (PARTITION BY passage ORDER BY doc_id, place)
),
judged AS (
    SELECT row_no, place, word, bool_or(is_repeat) OVER behind AS removed
    FROM starts
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
