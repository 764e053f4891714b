SELECT event_id, count(*) FILTER (rsvp_status = 0) AS unanswered,
    count(*) FILTER (rsvp_status = 1) AS accepted, count(*) FILTER (rsvp_status = 2) AS declined,
    count(*) - unanswered - accepted - declined AS other
FROM last_rsvp_changes
WHERE op <> 'D'
GROUP BY event_id
