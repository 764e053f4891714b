WITH scheduled AS (SELECT * FROM one_event WHERE event_end_time > event_start_time)
SELECT a.event_id, a.team_id, a.event_start_time, a.event_end_time, count(*) AS overlap_count
FROM scheduled a JOIN scheduled b
    ON a.team_id = b.team_id AND a.event_id <> b.event_id
    AND a.event_start_time < b.event_end_time AND b.event_start_time < a.event_end_time
GROUP BY ALL
