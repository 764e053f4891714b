SELECT membership_id, CAST(date_trunc('week', active_time) AS DATE) AS week_start,
    CASE WHEN week_start = date_trunc('week', min(joined_time)) THEN 'new' ELSE 'returning' END
        AS member_state,
    count(*) FILTER (status = 1) AS accepted_rsvps, count(*) FILTER (status = 2) AS declined_rsvps
FROM (
    SELECT membership_id, joined_time AS active_time, NULL AS status FROM joinings
    UNION ALL
    SELECT membership_id, responded_time, rsvp_status FROM staged_rsvps WHERE rsvp_status IN (1, 2)
) JOIN joinings USING (membership_id)
WHERE active_time >= date_trunc('week', joined_time)
GROUP BY membership_id, week_start
