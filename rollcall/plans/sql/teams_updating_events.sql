SELECT CAST(valid_from AS DATE) AS change_date, count(DISTINCT team_id) AS updating_teams,
    count(DISTINCT event_id) AS updated_events, count(*) AS update_count
FROM event_history
WHERE version_no > 1
GROUP BY change_date
