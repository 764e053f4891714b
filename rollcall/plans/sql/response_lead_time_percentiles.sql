WITH ranked AS (
    SELECT activity, rsvp_status_code,
        CAST(floor((epoch_us(event_start_time) - epoch_us(responded_time)) / 1e6) AS BIGINT)
            AS lead,
        row_number() OVER (PARTITION BY activity, rsvp_status_code ORDER BY lead) AS place,
        count(*) OVER (PARTITION BY activity, rsvp_status_code) AS n
    FROM staged_rsvps JOIN one_event USING (event_id) LEFT JOIN one_team USING (team_id)
    WHERE rsvp_status_code IN (1, 2) AND responded_time IS NOT NULL AND event_start_time IS NOT NULL
)
SELECT activity, rsvp_status_code, count(*) AS rsvp_count,
    min(lead) FILTER (100 * place >= 10 * n) AS p10_seconds,
    min(lead) FILTER (100 * place >= 50 * n) AS p50_seconds,
    min(lead) FILTER (100 * place >= 90 * n) AS p90_seconds
FROM ranked
GROUP BY activity, rsvp_status_code
