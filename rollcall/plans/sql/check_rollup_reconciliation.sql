WITH stored AS (
    SELECT event_id, responded_date, unnest([0, 1, 2]) AS code,
        unnest([num_unanswered_event_rsvps, num_accepted_event_rsvps, num_declined_event_rsvps])
            AS n
    FROM twice_run_rollup
),
source AS (
    SELECT event_id, responded_date, rsvp_status_code AS code, count(*) AS n
    FROM staged_rsvps
    WHERE rsvp_status_code IN (0, 1, 2)
    GROUP BY ALL
)
SELECT coalesce(a.event_id, b.event_id) AS event_id,
    coalesce(a.responded_date, b.responded_date) AS responded_date,
    coalesce(a.code, b.code) AS rsvp_status_code, coalesce(a.n, 0) AS stored_count,
    coalesce(b.n, 0) AS source_count, source_count - stored_count AS difference
FROM stored a FULL JOIN source b
    ON a.event_id IS NOT DISTINCT FROM b.event_id
    AND a.responded_date IS NOT DISTINCT FROM b.responded_date AND a.code = b.code
WHERE difference <> 0
