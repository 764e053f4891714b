SELECT event_id, count(*) FILTER (rsvp_status = 1) AS accepted,
    count(*) FILTER (rsvp_status IN (0, 1, 2)) AS invited,
    accepted / nullif(invited, 0) AS attendance_rate
FROM event_rsvps
GROUP BY event_id
