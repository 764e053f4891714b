WITH answering AS (
    SELECT team_id, count(*) FILTER (rsvp_status IN (0, 1, 2)) AS n_invited,
        count(*) FILTER (rsvp_status = 1) AS n_accepted,
        count(DISTINCT membership_id) FILTER (rsvp_status IN (1, 2)) AS n_members
    FROM one_event JOIN event_rsvps USING (event_id)
    GROUP BY team_id
)
SELECT t.team_id, activity, country_code,
    (SELECT count(*) FROM one_membership m WHERE m.team_id = t.team_id) AS member_count,
    (SELECT count(*) FROM one_event e WHERE e.team_id = t.team_id) AS event_count,
    (SELECT max(event_start_time) FROM one_event e WHERE e.team_id = t.team_id) AS last_event_start,
    coalesce(n_invited, 0) AS invited, coalesce(n_accepted, 0) AS accepted,
    coalesce(n_members, 0) AS answering_members,
    n_accepted / nullif(n_invited, 0) AS attendance_rate
FROM one_team t LEFT JOIN answering a ON t.team_id = a.team_id
