SELECT activity_date, count(DISTINCT team_id) FILTER (activity_date <= last_day + 6) AS active_7d,
    count(DISTINCT team_id) AS active_28d
FROM team_calendar LEFT JOIN team_days ON activity_date BETWEEN first_day AND last_day + 27
GROUP BY activity_date
