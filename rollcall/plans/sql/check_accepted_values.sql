SELECT rsvp_status, count(*) AS row_count, count(DISTINCT event_id) AS event_count
FROM event_rsvps
WHERE rsvp_status NOT IN (0, 1, 2)
GROUP BY rsvp_status
