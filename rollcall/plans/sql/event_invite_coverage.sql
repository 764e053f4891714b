WITH eligible AS (
    SELECT event_id, membership_id
    FROM one_event JOIN one_membership USING (team_id)
    WHERE joined_time <= event_start_time
),
invited AS (
    SELECT DISTINCT event_id, membership_id FROM event_rsvps WHERE membership_id IS NOT NULL
),
counts AS (
    SELECT coalesce(e.event_id, i.event_id) AS event_id, count(e.event_id) AS n_eligible,
        count(*) FILTER (e.event_id = i.event_id) AS n_covered,
        count(*) FILTER (e.event_id IS NULL) AS n_other
    FROM eligible e FULL JOIN invited i
        ON e.event_id = i.event_id AND e.membership_id = i.membership_id
    GROUP BY 1
)
SELECT event_id, team_id, coalesce(n_eligible, 0) AS eligible_members,
    coalesce(n_covered, 0) AS covered_members,
    eligible_members - covered_members AS missing_members,
    coalesce(n_other, 0) AS other_members
FROM one_event LEFT JOIN counts USING (event_id)
WHERE team_id IS NOT NULL AND event_start_time IS NOT NULL
