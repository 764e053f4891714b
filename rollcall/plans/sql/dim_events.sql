SELECT event_id, e.team_id, activity, country_code, event_start_time, event_end_time, latitude,
    longitude, region
FROM located_events e LEFT JOIN one_team t ON e.team_id = t.team_id
