SELECT r.change_seq AS rsvp_change_seq, r.event_id, r.membership_id, r.changed_at AS declined_at,
    e.change_seq AS event_change_seq, e.changed_at AS edited_at
FROM rsvp_changes r JOIN event_changes e
    ON r.event_id = e.event_id
    AND r.changed_at BETWEEN e.changed_at AND e.changed_at + INTERVAL 24 HOUR
WHERE r.rsvp_status = 2 AND r.op <> 'D' AND e.op = 'U'
QUALIFY row_number() OVER (
    PARTITION BY r.change_seq ORDER BY e.changed_at DESC, e.change_seq DESC
) = 1
