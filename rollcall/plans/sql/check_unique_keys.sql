WITH variants(table_name, key_value, n) AS (
    SELECT 'teams', team_id, n FROM (SELECT *, count(*) AS n FROM staged_teams GROUP BY ALL)
    UNION ALL
    SELECT 'memberships', membership_id, n
    FROM (SELECT *, count(*) AS n FROM staged_memberships GROUP BY ALL)
    UNION ALL
    SELECT 'team_events', event_id, n FROM (SELECT *, count(*) AS n FROM staged_events GROUP BY ALL)
    UNION ALL
    SELECT 'event_rsvps', event_rsvp_id, n
    FROM (SELECT * EXCLUDE (rsvp_status, loaded_at), count(*) AS n FROM staged_rsvps GROUP BY ALL)
)
SELECT table_name, key_value, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS variant_count
FROM variants
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING sum(n) > 1
