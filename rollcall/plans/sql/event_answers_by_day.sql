WITH standing AS (
    SELECT event_id, as_of_date, rsvp_status_code
    FROM (SELECT DISTINCT event_id, responded_date AS as_of_date FROM invitations)
    JOIN invitations USING (event_id)
    WHERE responded_date <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY event_id, as_of_date, membership_id
        ORDER BY responded_time DESC, event_rsvp_id DESC, rsvp_status_code DESC
    ) = 1
)
SELECT event_id, as_of_date, count(*) FILTER (rsvp_status_code = 0) AS members_unanswered,
    count(*) FILTER (rsvp_status_code = 1) AS members_accepted,
    count(*) FILTER (rsvp_status_code = 2) AS members_declined
FROM standing
GROUP BY event_id, as_of_date
