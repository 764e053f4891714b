SELECT * FROM (
    SELECT 'memberships' AS table_name, 'group_id' AS column_name, membership_id AS row_id,
        group_id AS missing_key
    FROM memberships ANTI JOIN teams ON group_id = team_id
    UNION ALL
    SELECT 'team_events', 'team_id', event_id, team_id
    FROM team_events ANTI JOIN teams USING (team_id)
    UNION ALL
    SELECT 'event_rsvps', 'event_id', event_rsvp_id, event_id
    FROM event_rsvps ANTI JOIN team_events USING (event_id)
    UNION ALL
    SELECT 'event_rsvps', 'membership_id', event_rsvp_id, membership_id
    FROM event_rsvps ANTI JOIN memberships USING (membership_id)
)
WHERE missing_key IS NOT NULL
