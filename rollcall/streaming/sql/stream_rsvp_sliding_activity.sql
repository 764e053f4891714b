SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS change_count,
    count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
    count(*) FILTER (op = 'D') AS deletes,
    count(*) FILTER (op <> 'D' AND rsvp_status = 1) AS acceptances
FROM (
    SELECT op, rsvp_status,
        time_bucket(INTERVAL 15 MINUTE, changed_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (SELECT DISTINCT * FROM rsvp_changes)
)
GROUP BY window_start
