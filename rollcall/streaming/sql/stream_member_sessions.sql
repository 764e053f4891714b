WITH marked AS (
    SELECT *, changed_at > lag(changed_at) OVER w + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM rsvp_changes WHERE membership_id IS NOT NULL AND op <> 'D')
    WINDOW w AS (PARTITION BY membership_id ORDER BY changed_at, change_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER w AS session_no
    FROM marked
    WINDOW w AS (PARTITION BY membership_id ORDER BY changed_at, change_seq)
)
SELECT membership_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS change_count, count(DISTINCT event_id) AS event_count
FROM numbered
GROUP BY membership_id, session_no
