WITH weekly AS (
    SELECT geo, keyword, week_date, max(interest) AS interest
    FROM interest_over_time
    UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
    GROUP BY ALL
),
monthly AS (
    SELECT geo, keyword, date_trunc('month', week_date) AS start, count(*) AS weeks,
        avg(interest) AS mean
    FROM weekly GROUP BY ALL
)
SELECT
    m.geo,
    m.keyword,
    strftime(m.start, '%Y-%m') AS month,
    m.weeks,
    m.mean AS mean_interest,
    p.mean AS prior_mean_interest,
    m.mean / nullif(p.mean, 0) AS ratio
FROM monthly m
LEFT JOIN monthly p
    ON p.geo = m.geo AND p.keyword = m.keyword AND p.start = m.start - INTERVAL 1 YEAR
