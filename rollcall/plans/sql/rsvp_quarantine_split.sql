SELECT event_rsvp_id, event_id, membership_id, rsvp_status, responded_time,
    CASE
        WHEN event_rsvp_id IS NULL OR event_id IS NULL OR membership_id IS NULL
            OR rsvp_status IS NULL OR responded_time IS NULL THEN 'null_value'
        WHEN rsvp_status NOT IN (0, 1, 2) THEN 'bad_status'
        WHEN count(*) OVER (PARTITION BY event_rsvp_id) > 1 THEN 'repeated_id'
        WHEN event_id NOT IN (SELECT event_id FROM one_event) THEN 'unknown_event'
        WHEN membership_id NOT IN (SELECT membership_id FROM one_membership) THEN 'unknown_member'
        ELSE 'clean'
    END AS outcome
FROM staged_rsvps
