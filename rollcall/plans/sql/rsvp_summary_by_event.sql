SELECT event_id, count(DISTINCT membership_id) FILTER (rsvp_status = 0) AS members_unanswered,
    count(DISTINCT membership_id) FILTER (rsvp_status = 1) AS members_accepted,
    count(DISTINCT membership_id) FILTER (rsvp_status = 2) AS members_declined
FROM event_rsvps
GROUP BY event_id
