WITH detected AS (
    SELECT * FROM extracted_events
    WINDOW w AS (PARTITION BY event_id ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1
        OR team_id IS DISTINCT FROM lag(team_id) OVER w
        OR event_start_time IS DISTINCT FROM lag(event_start_time) OVER w
        OR event_end_time IS DISTINCT FROM lag(event_end_time) OVER w
        OR latitude IS DISTINCT FROM lag(latitude) OVER w
        OR longitude IS DISTINCT FROM lag(longitude) OVER w
)
SELECT event_id, CAST(row_number() OVER w AS INTEGER) AS version_no, team_id, event_start_time,
    event_end_time, latitude, longitude, extracted_at AS valid_from,
    lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM detected
WINDOW w AS (PARTITION BY event_id ORDER BY extracted_at)
