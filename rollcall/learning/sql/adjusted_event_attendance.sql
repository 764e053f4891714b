WITH RECURSIVE pairs AS (
    SELECT event_id, membership_id, max(CAST(rsvp_status = 1 AS INTEGER)) AS y, avg(y) OVER () AS g
    FROM invitations
    GROUP BY event_id, membership_id
),
event_effects(pass, event_id, effect) AS (
    SELECT DISTINCT 0, event_id, CAST(0 AS DOUBLE) FROM pairs
    UNION ALL
    SELECT pass + 1, event_id, sum(y - g - member_effect) / (count(*) + 5)
    FROM (
        SELECT *, sum(y - g - effect) OVER member / (count(*) OVER member + 5) AS member_effect
        FROM pairs JOIN event_effects USING (event_id)
        WHERE pass < 10
        WINDOW member AS (PARTITION BY membership_id)
    )
    GROUP BY pass, event_id
)
SELECT event_id, count(*) AS member_count, avg(y) AS raw_rate, min(g + effect) AS adjusted_rate
FROM pairs JOIN event_effects USING (event_id)
WHERE pass = 10
GROUP BY event_id
