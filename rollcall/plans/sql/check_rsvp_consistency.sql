SELECT e.team_id, count(*) AS rsvp_count, count(*) FILTER (m.team_id <> e.team_id) AS other_team,
    count(*) FILTER (responded_time < joined_time) AS before_joining,
    count(*) FILTER (responded_time < created_time) AS before_creation,
    count(*) FILTER (responded_time > event_end_time) AS after_end
FROM staged_rsvps JOIN one_event e USING (event_id) JOIN one_membership m USING (membership_id)
GROUP BY e.team_id
