SELECT team_id, count(DISTINCT r.event_id) AS event_count,
    count(*) FILTER (rsvp_status = 1) AS accepted,
    count(*) FILTER (rsvp_status IN (0, 1, 2)) AS invited,
    accepted / nullif(invited, 0) AS attendance_rate
FROM staged_rsvps r LEFT JOIN one_event e ON r.event_id = e.event_id
WHERE responded_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
GROUP BY team_id
