WITH answers AS (
    SELECT membership_id, event_id, event_start_time, rsvp_status_code = 1 AS accepts
    FROM invitations
    JOIN (
        SELECT event_id, min(event_start_time) AS event_start_time FROM staged_events GROUP BY 1
    ) USING (event_id)
    WHERE event_start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, membership_id
        ORDER BY responded_time DESC, event_rsvp_id DESC, rsvp_status_code DESC
    ) = 1
),
members AS (
    SELECT membership_id, count(*) AS event_count, count(*) FILTER (accepts) AS accepted_count,
        string_split(
            string_agg(if(accepts, 'y', '-'), '' ORDER BY event_start_time, event_id), '-'
        ) AS runs
    FROM answers
    GROUP BY membership_id
)
SELECT membership_id, event_count, accepted_count, length(list_max(runs)) AS longest_streak,
    length(runs[-1]) AS current_streak
FROM members
