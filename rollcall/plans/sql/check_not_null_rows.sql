SELECT column_name, event_rsvp_id, event_id, membership_id, rsvp_status_code, responded_time
FROM (
    SELECT *, unnest([
        CASE WHEN event_rsvp_id IS NULL THEN 'event_rsvp_id' END,
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN membership_id IS NULL THEN 'membership_id' END,
        CASE WHEN rsvp_status_code IS NULL THEN 'rsvp_status_code' END,
        CASE WHEN responded_time IS NULL THEN 'responded_time' END
    ]) AS column_name
    FROM staged_rsvps
)
WHERE column_name IS NOT NULL
