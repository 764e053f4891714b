WITH flagged AS (
    SELECT CAST(loaded_at AS DATE) AS load_date,
        event_rsvp_id IS NULL OR event_id IS NULL OR membership_id IS NULL AS no_key,
        coalesce(rsvp_status NOT IN (0, 1, 2), TRUE) AS no_status,
        responded_time IS NULL AS no_time,
        event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM one_event) AS no_event,
        membership_id IS NOT NULL
            AND membership_id NOT IN (SELECT membership_id FROM one_membership) AS no_member
    FROM staged_rsvps
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (no_key) AS null_keys,
    count(*) FILTER (no_status) AS bad_status, count(*) FILTER (no_time) AS undated,
    count(*) FILTER (no_event) AS unknown_events, count(*) FILTER (no_member) AS unknown_members,
    count(*) FILTER (no_key OR no_status OR no_time OR no_event OR no_member) AS failing_rows
FROM flagged
GROUP BY load_date
