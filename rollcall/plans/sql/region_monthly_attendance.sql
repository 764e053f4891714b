SELECT region, CAST(date_trunc('month', event_start_time) AS DATE) AS month_start,
    count(DISTINCT e.event_id) AS num_events, count(*) FILTER (rsvp_status = 1) AS accepted,
    count(*) FILTER (rsvp_status IN (0, 1, 2)) AS invited,
    accepted / nullif(invited, 0) AS attendance_rate
FROM located_events e LEFT JOIN event_rsvps r ON e.event_id = r.event_id
GROUP BY region, month_start
