SELECT event_id, membership_id, event_rsvp_id, rsvp_status_code, responded_time,
    count(*) OVER pair AS answer_count,
    CAST(count(DISTINCT rsvp_status_code) OVER pair AS INTEGER) AS status_count
FROM invitations
WINDOW pair AS (PARTITION BY event_id, membership_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id, membership_id
    ORDER BY responded_time DESC, event_rsvp_id DESC, rsvp_status_code DESC
) = 1
