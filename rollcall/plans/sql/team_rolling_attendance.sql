WITH daily AS (
    SELECT team_id, responded_date, count(*) FILTER (rsvp_status = 1) AS accepted,
        count(*) AS invited
    FROM staged_rsvps JOIN one_event USING (event_id)
    WHERE rsvp_status IN (0, 1, 2) AND responded_date IS NOT NULL AND team_id IS NOT NULL
    GROUP BY team_id, responded_date
)
SELECT d.team_id, d.responded_date, CAST(sum(w.accepted) AS BIGINT) AS accepted_30d,
    CAST(sum(w.invited) AS BIGINT) AS invited_30d, accepted_30d / invited_30d AS attendance_rate_30d
FROM daily d JOIN daily w
    ON d.team_id = w.team_id AND d.responded_date - w.responded_date BETWEEN 0 AND 29
GROUP BY d.team_id, d.responded_date
