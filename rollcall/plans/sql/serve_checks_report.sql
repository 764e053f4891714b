WITH stored AS (
    SELECT event_id, responded_date, num_unanswered_event_rsvps AS n,
        unique_members_with_unanswered_event_rsvps AS u
    FROM rollup_of(staged_rsvps)
),
counts(column_name, check_name, failures) AS (
    SELECT 'event_id', 'not_null', count(*) FROM stored WHERE event_id IS NULL
    UNION ALL
    SELECT 'responded_date', 'not_null', count(*) FROM stored WHERE responded_date IS NULL
    UNION ALL
    SELECT 'num_unanswered_event_rsvps', 'not_null', count(*) FROM stored WHERE n IS NULL
    UNION ALL
    SELECT 'unique_members_with_unanswered_event_rsvps', 'not_null', count(*)
    FROM stored WHERE u IS NULL
    UNION ALL
    SELECT 'event_id', 'unique', count(event_id)
    FROM (SELECT event_id FROM stored GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'responded_date', 'unique', count(responded_date)
    FROM (SELECT responded_date FROM stored GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'event_id,responded_date', 'unique', count(*)
    FROM (SELECT event_id, responded_date FROM stored GROUP BY 1, 2 HAVING count(*) > 1)
    UNION ALL
    SELECT 'event_id', 'relationships', count(event_id)
    FROM stored ANTI JOIN team_events USING (event_id)
    UNION ALL
    SELECT 'num_unanswered_event_rsvps', 'non_negative', count(*) FROM stored WHERE n < 0
    UNION ALL
    SELECT 'unique_members_with_unanswered_event_rsvps', 'non_negative', count(*)
    FROM stored WHERE u < 0
    UNION ALL
    SELECT 'unique_members_with_unanswered_event_rsvps', 'at_most_rsvps', count(*)
    FROM stored WHERE u > n
)
SELECT *, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM counts
