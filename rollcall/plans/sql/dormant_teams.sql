WITH event_days AS (
    SELECT team_id, day, last_day, day - lag(day) OVER (PARTITION BY team_id ORDER BY day) AS gap
    FROM (
        SELECT team_id, CAST(event_start_time AS DATE) AS day,
            CAST(max(greatest(event_start_time, event_end_time)) AS DATE) AS last_day
        FROM staged_events GROUP BY ALL
    )
    WHERE team_id IS NOT NULL AND day IS NOT NULL
)
SELECT team_id, count(*) AS event_days, max(last_day) AS last_event_date, avg(gap) AS mean_gap_days,
    CAST(DATE '2025-01-01' - max(last_day) AS INTEGER) AS days_silent
FROM event_days
GROUP BY team_id
HAVING days_silent > 28 AND days_silent > 3 * coalesce(mean_gap_days, 0)
