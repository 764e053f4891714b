WITH delivered(log_name, id, change_seq, op, changed_at, batch_no) AS (
    SELECT 'rsvp_changes', event_rsvp_id, change_seq, op, changed_at, batch_no FROM rsvp_changes
    UNION ALL
    SELECT 'event_changes', event_id, change_seq, op, changed_at, batch_no FROM event_changes
    UNION ALL
    SELECT 'membership_changes', membership_id, change_seq, op, changed_at, batch_no
    FROM membership_changes
),
changes AS (
    SELECT *, lag(op) OVER (PARTITION BY log_name, id ORDER BY changed_at, change_seq) AS op_before,
        max(changed_at) OVER (
            PARTITION BY log_name ORDER BY batch_no
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL)
)
SELECT log_name, batch_no, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS change_count,
    count(*) FILTER (id IS NULL) AS null_ids,
    count(*) FILTER (changed_at < latest_before) AS late_changes,
    count(id) FILTER (op = 'I' AND op_before <> 'D' OR op <> 'I' AND op_before = 'D')
        AS bad_sequence
FROM changes
GROUP BY log_name, batch_no
