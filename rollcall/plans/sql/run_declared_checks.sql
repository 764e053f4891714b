WITH declared(check_name, model_name) AS (VALUES
    ('has_country', 'stg_teams'), ('has_events', 'stg_teams'), ('known_role', 'stg_memberships'),
    ('one_answer', 'stg_event_rsvps'), ('ends_after_start', 'stg_events')
), failing(check_name, row_id) AS (
    SELECT 'has_country', team_id FROM staged_teams WHERE country_code IS NULL
    UNION ALL
    SELECT 'has_events', team_id FROM staged_teams ANTI JOIN staged_events USING (team_id)
    WHERE team_id IS NOT NULL
    UNION ALL
    SELECT 'known_role', membership_id FROM staged_memberships
    WHERE role_title NOT IN ('member', 'guardian', 'coach', 'admin', 'treasurer')
    UNION ALL
    (SELECT 'one_answer', event_rsvp_id FROM staged_rsvps
    WHERE event_id IS NOT NULL AND membership_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY event_id, membership_id) > 1)
    UNION ALL
    SELECT 'ends_after_start', event_id FROM staged_events WHERE event_end_time < event_start_time
)
SELECT d.check_name, model_name, if(f.check_name IS NULL, 'pass', 'fail') AS status, row_id
FROM declared d LEFT JOIN failing f ON f.check_name = d.check_name
UNION ALL
SELECT 'has_member', 'stg_events', 'error', NULL
