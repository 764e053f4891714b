WITH earlier AS (
    SELECT * FROM rsvp_changes
    WHERE event_rsvp_id IS NOT NULL AND changed_at < TIMESTAMP '2025-01-15 00:00:00'
)
SELECT * EXCLUDE (loaded_at) FROM event_rsvps ANTI JOIN earlier USING (event_rsvp_id)
UNION ALL
SELECT event_rsvp_id, event_id, membership_id, rsvp_status, responded_at
FROM earlier
QUALIFY op <> 'D'
    AND row_number() OVER (PARTITION BY event_rsvp_id ORDER BY changed_at DESC, change_seq DESC) = 1
