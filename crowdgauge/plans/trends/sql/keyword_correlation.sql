WITH series AS (
    SELECT * EXCLUDE (is_partial) FROM interest_over_time
    WHERE remote_work IS NOT NULL AND work_from_home IS NOT NULL
      AND remote_job IS NOT NULL AND hybrid_work IS NOT NULL
),
tall AS MATERIALIZED (
    SELECT * FROM (SELECT row_number() OVER () AS row_no, * FROM series)
    UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
)
SELECT
    a.geo,
    a.keyword AS keyword_a,
    b.keyword AS keyword_b,
    count(*) AS row_count,
    CASE WHEN min(a.interest) < max(a.interest) AND min(b.interest) < max(b.interest)
        THEN corr(a.interest, b.interest) END AS correlation
FROM tall a JOIN tall b ON a.row_no = b.row_no AND a.keyword < b.keyword
GROUP BY ALL
