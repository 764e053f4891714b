WITH runs(run_no, last_batch) AS (
    VALUES (1, NULL), (2, 7), (3, 14), (4, 21), (5, 21), (6, 2147483647)
), standing AS (
    SELECT * FROM runs JOIN rsvp_changes ON batch_no <= last_batch AND event_rsvp_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, event_rsvp_id ORDER BY changed_at DESC, change_seq DESC) = 1
), state AS (
    SELECT run_no, event_id, membership_id, rsvp_status, responded_at
    FROM (SELECT * FROM runs, event_rsvps) ANTI JOIN standing USING (run_no, event_rsvp_id)
    UNION ALL
    SELECT run_no, event_id, membership_id, rsvp_status, responded_at FROM standing WHERE op <> 'D'
)
SELECT run_no, CAST(read_time(responded_at) AS DATE) AS responded_date,
    count(DISTINCT [event_id]) AS rollup_rows,
    count(*) FILTER (rsvp_status = 0) AS unanswered,
    count(*) FILTER (rsvp_status = 1) AS accepted,
    count(*) FILTER (rsvp_status = 2) AS declined,
    count(DISTINCT (event_id, rsvp_status, membership_id))
        FILTER (rsvp_status IN (0, 1, 2) AND membership_id IS NOT NULL) AS member_total
FROM state GROUP BY 1, 2
