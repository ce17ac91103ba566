WITH weekly AS (
    SELECT geo, keyword, week_date, max(interest) AS interest
    FROM interest_over_time
    UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
    GROUP BY ALL
)
SELECT
    a.geo,
    a.keyword,
    a.week_date AS week_before,
    b.week_date AS week_after,
    CAST((b.week_date - a.week_date - 1) // 7 AS INTEGER) AS missing_weeks
FROM weekly a
ASOF JOIN weekly b ON a.geo = b.geo AND a.keyword = b.keyword AND a.week_date < b.week_date
WHERE b.week_date - a.week_date > 7
