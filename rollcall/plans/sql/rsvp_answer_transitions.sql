WITH steps AS (
    SELECT *, lag(to_status) OVER (
        PARTITION BY event_id, membership_id ORDER BY responded_time, to_status
    ) AS from_status
    FROM (
        SELECT DISTINCT event_id, membership_id, responded_time, rsvp_status_code AS to_status
        FROM invitations
        WHERE responded_time IS NOT NULL
    )
)
SELECT CAST(date_trunc('month', responded_time) AS DATE) AS month_start, from_status, to_status,
    count(*) AS transition_count, count(DISTINCT membership_id) AS member_count,
    count(DISTINCT event_id) AS event_count
FROM steps
WHERE from_status IS NOT NULL
GROUP BY month_start, from_status, to_status
