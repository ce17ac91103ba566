WITH weekly AS (
    SELECT geo, keyword, week_date, max(interest) AS interest
    FROM interest_over_time
    UNPIVOT (interest FOR keyword IN (remote_work, work_from_home, remote_job, hybrid_work))
    GROUP BY ALL
)
SELECT
    *,
    median(CAST(interest AS DOUBLE)) OVER earlier AS baseline,
    CAST(count(*) OVER earlier AS INTEGER) AS baseline_weeks,
    interest / baseline AS ratio
FROM weekly
WINDOW earlier AS (
    PARTITION BY geo, keyword ORDER BY week_date
    RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_weeks >= 8 AND baseline > 0 AND interest >= 1.5 * baseline
