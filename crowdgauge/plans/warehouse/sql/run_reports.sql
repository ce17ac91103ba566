WITH facts AS (
    SELECT * FROM activity_logs
    WHERE action IS NOT NULL AND device IS NOT NULL AND region IS NOT NULL
      AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'
),
spans AS (
    SELECT
        session_id,
        CAST(date_trunc('week', event_timestamp) AS DATE) AS week_start,
        count(*) AS events,
        CAST(floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp))) AS BIGINT)
            AS session_length_seconds
    FROM facts GROUP BY ALL
),
cells AS (
    SELECT
        CAST(event_timestamp AS DATE) AS play_date,
        region,
        CAST(hour(event_timestamp) AS INTEGER) AS peak_hour,
        count(*) AS play_count
    FROM facts WHERE action = 'play' GROUP BY ALL
)
(
    SELECT
        'top_categories' AS report,
        CAST(NULL AS VARCHAR) AS period,
        category AS label,
        CAST(count(*) AS DOUBLE) AS value
    FROM facts JOIN content_metadata USING (content_id) WHERE action = 'play'
    GROUP BY category ORDER BY value DESC, category NULLS FIRST LIMIT 10
)
UNION ALL
SELECT 'weekly_session_length', CAST(week_start AS VARCHAR), NULL, avg(session_length_seconds)
FROM spans GROUP BY week_start
UNION ALL
SELECT 'monthly_active_users', strftime(event_timestamp, '%Y-%m'), region, count(DISTINCT user_id)
FROM facts WHERE log_date < DATE '2024-03-28' GROUP BY 2, 3
UNION ALL
(
    SELECT 'peak_hours', play_date || ' ' || printf('%02d', peak_hour), region, play_count
    FROM cells ORDER BY play_count DESC, play_date NULLS FIRST, region, peak_hour NULLS FIRST
    LIMIT 10
)
