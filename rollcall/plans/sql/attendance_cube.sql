SELECT CAST(grouping(country_code, activity, month_start) AS INTEGER) AS total_level, country_code,
    activity, month_start, count(*) AS invited, count(*) FILTER (rsvp_status = 1) AS accepted,
    count(DISTINCT membership_id) FILTER (rsvp_status = 1) AS accepting_members,
    accepted / invited AS attendance_rate
FROM (SELECT *, CAST(date_trunc('month', responded_date) AS DATE) AS month_start FROM staged_rsvps)
LEFT JOIN one_event USING (event_id)
LEFT JOIN one_team USING (team_id)
WHERE rsvp_status IN (0, 1, 2)
GROUP BY CUBE (country_code, activity, month_start)
HAVING count(*) > 0
