WITH framed AS (
    SELECT * FROM interest_over_time WHERE week_date BETWEEN DATE '2023-04-16' AND DATE '2024-04-14'
)
SELECT 'time' AS dataset, geo, week_date, NULL AS geo_name, * EXCLUDE (geo, week_date)
FROM framed WHERE geo IN (SELECT geo FROM interest_by_region)
UNION ALL
SELECT 'region', geo, NULL, * EXCLUDE (geo), NULL
FROM interest_by_region WHERE geo IN (SELECT geo FROM framed)
