-- The teams are compared only after grouping; otherwise DuckDB joins on the inequality first.
WITH RECURSIVE guests AS (
    SELECT e.team_id AS a, unnest(list(DISTINCT m.team_id)) AS b
    FROM event_rsvps JOIN one_event e USING (event_id) JOIN one_membership m USING (membership_id)
    WHERE rsvp_status = 1
    GROUP BY a
),
visits AS MATERIALIZED (SELECT a, b FROM guests WHERE a <> b),
links AS MATERIALIZED (SELECT a, b FROM visits UNION SELECT b, a FROM visits),
-- A network's least team has no lesser neighbour, and reaches the rest through greater teams.
reach(origin, team_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reach JOIN links ON team_id = a WHERE b > origin
)
SELECT team_id, min(origin) AS network_id, count(*) OVER (PARTITION BY network_id) AS network_size,
    linked_teams
FROM reach
JOIN (SELECT a AS team_id, count(*) AS linked_teams FROM links GROUP BY a) USING (team_id)
GROUP BY team_id, linked_teams
