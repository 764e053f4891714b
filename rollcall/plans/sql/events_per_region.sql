SELECT region, count(*) AS num_events, count(DISTINCT team_id) AS num_teams,
    count(*) FILTER (event_id IN (SELECT event_id FROM event_rsvps)) AS events_with_rsvps
FROM located_events
GROUP BY region
