SELECT activity_date, count(DISTINCT team_id) AS active_teams,
    count(DISTINCT team_id) FILTER (first_day = last_day) AS teams_within_day
FROM team_calendar LEFT JOIN team_days ON activity_date BETWEEN first_day AND last_day
GROUP BY activity_date
