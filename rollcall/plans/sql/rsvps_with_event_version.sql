WITH states AS (
    SELECT event_id, op, changed_at, change_seq, team_id, event_start_time FROM staged_event_changes
    UNION ALL
    SELECT event_id, 'I', NULL, NULL, team_id, event_start_time FROM one_event
)
SELECT r.change_seq, r.event_id, r.changed_at,
    CASE WHEN s.op IS NULL THEN 'unknown' WHEN s.op = 'D' THEN 'deleted' ELSE 'live' END
        AS event_state,
    CASE WHEN s.op <> 'D' THEN s.team_id END AS team_id,
    CASE WHEN s.op <> 'D' THEN s.event_start_time END AS event_start_time
FROM rsvp_changes r
LEFT JOIN states s
    ON r.event_id = s.event_id AND coalesce(s.changed_at, '-infinity') <= r.changed_at
WHERE r.op <> 'D'
QUALIFY row_number() OVER (
    PARTITION BY r.change_seq ORDER BY s.changed_at DESC, s.change_seq DESC
) = 1
