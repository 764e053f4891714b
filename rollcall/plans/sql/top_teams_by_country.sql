WITH per_team AS (
    SELECT country_code, team_id, count(*) FILTER (rsvp_status = 1) AS accepted,
        count(*) FILTER (rsvp_status IN (0, 1, 2)) AS invited
    FROM event_rsvps JOIN one_event USING (event_id) JOIN one_team USING (team_id)
    WHERE country_code IS NOT NULL
    GROUP BY country_code, team_id
)
SELECT country_code,
    CAST(row_number() OVER (PARTITION BY country_code ORDER BY accepted DESC, invited, team_id)
        AS INTEGER) AS team_rank,
    team_id, accepted, invited, accepted / invited AS attendance_rate
FROM per_team
WHERE accepted > 0
QUALIFY team_rank <= 10
