WITH children(column_name, id) AS (
    SELECT 'event_id', event_id FROM event_rsvps
    UNION ALL
    SELECT 'membership_id', membership_id FROM event_rsvps
),
parents(column_name, id) AS (
    SELECT 'event_id', event_id FROM team_events
    UNION ALL
    SELECT 'membership_id', membership_id FROM memberships
),
first_changes(column_name, id, op) AS (
    SELECT 'event_id', event_id, first(op ORDER BY changed_at, change_seq)
    FROM event_changes GROUP BY event_id
    UNION ALL
    SELECT 'membership_id', membership_id, first(op ORDER BY changed_at, change_seq)
    FROM membership_changes GROUP BY membership_id
),
explained AS (
    SELECT column_name, id, CASE
        WHEN op = 'I' THEN 'parent_inserted_later'
        WHEN op IS NOT NULL THEN 'parent_missing_from_load'
        WHEN EXISTS (
            FROM parents p
            WHERE p.column_name = c.column_name AND lower(trim(p.id, ' ')) = lower(trim(c.id, ' '))
        ) THEN 'other_case_or_spacing'
        ELSE 'unexplained'
    END AS cause
    FROM children c
    ANTI JOIN parents USING (column_name, id)
    LEFT JOIN first_changes USING (column_name, id)
    WHERE id IS NOT NULL
)
SELECT column_name, cause, count(DISTINCT id) AS key_count, count(*) AS row_count
FROM explained
GROUP BY column_name, cause
