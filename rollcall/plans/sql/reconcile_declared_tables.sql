WITH compared(comparison, is_right, key_1, key_2, is_accepted, member) AS (
    SELECT 'event_rsvps', FALSE, event_id, responded_date::VARCHAR, rsvp_status = 1, NULL
    FROM staged_rsvps
    UNION ALL
    SELECT 'event_rsvps', TRUE, event_id, responded_date::VARCHAR, rsvp_status_code = 1, NULL
    FROM staged_changed_rsvps
    UNION ALL
    SELECT 'memberships', FALSE, group_id, role_title, NULL, membership_id FROM memberships
    UNION ALL
    SELECT 'memberships', TRUE, group_id, role_title, NULL, membership_id FROM changed_memberships
    UNION ALL SELECT 'team_events', FALSE, team_id, NULL, NULL, NULL FROM team_events
    UNION ALL SELECT 'team_events', TRUE, team_id, NULL, NULL, NULL FROM changed_events
), measured AS (
    SELECT comparison, key_1, key_2, unnest(['rows', 'accepted', 'members']) AS measure_name,
        unnest([count(*) FILTER (NOT is_right), count(*) FILTER (NOT is_right AND is_accepted),
            count(DISTINCT member) FILTER (NOT is_right)]) AS left_value,
        unnest([count(*) FILTER (is_right), count(*) FILTER (is_right AND is_accepted),
            count(DISTINCT member) FILTER (is_right)]) AS right_value
    FROM compared GROUP BY comparison, key_1, key_2
)
SELECT *, right_value - left_value AS difference FROM measured WHERE left_value <> right_value
