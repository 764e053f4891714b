WITH null_counts AS (
    SELECT 'stg_teams' AS model_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staged_teams) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_memberships', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staged_memberships) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_events', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staged_events) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_event_rsvps', *
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (rsvp_status, loaded_at, responded_date)))
        FROM staged_rsvps
    ) ON COLUMNS(*))
),
counts(model_name, column_name, check_name, failures) AS (
    SELECT model_name, name, 'not_null', value FROM null_counts
    UNION ALL
    SELECT 'stg_events', 'membership_id', 'not_null', NULL
    UNION ALL
    SELECT 'stg_teams', 'team_id', 'unique', count(team_id)
    FROM (SELECT team_id FROM teams GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_memberships', 'membership_id', 'unique', count(membership_id)
    FROM (SELECT membership_id FROM memberships GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_events', 'event_id', 'unique', count(event_id)
    FROM (SELECT event_id FROM team_events GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_event_rsvps', 'event_rsvp_id', 'unique', count(event_rsvp_id)
    FROM (SELECT event_rsvp_id FROM event_rsvps GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_memberships', 'team_id', 'relationships', count(team_id)
    FROM staged_memberships ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'stg_events', 'team_id', 'relationships', count(team_id)
    FROM team_events ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'stg_event_rsvps', 'event_id', 'relationships', count(event_id)
    FROM event_rsvps ANTI JOIN team_events USING (event_id)
    UNION ALL
    SELECT 'stg_event_rsvps', 'membership_id', 'relationships', count(membership_id)
    FROM event_rsvps ANTI JOIN memberships USING (membership_id)
    UNION ALL
    SELECT 'stg_event_rsvps', 'rsvp_status_code', 'accepted_values',
        count(DISTINCT rsvp_status_code)
    FROM staged_rsvps WHERE rsvp_status_code NOT IN (0, 1, 2)
)
SELECT *, CASE WHEN failures IS NULL THEN 'error' WHEN failures > 0 THEN 'fail' ELSE 'pass' END
    AS status
FROM counts
