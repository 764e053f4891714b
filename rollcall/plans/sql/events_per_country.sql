SELECT coalesce(country_code, 'unknown') AS region, count(*) AS num_events,
    count(DISTINCT e.team_id) AS num_teams
FROM one_event e LEFT JOIN one_team t ON e.team_id = t.team_id
GROUP BY region
