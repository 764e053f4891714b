SELECT batch_no, count(*) AS row_count, count(DISTINCT change_seq) AS change_count,
    min(change_seq) AS min_change_seq, max(change_seq) AS max_change_seq,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM rsvp_changes
GROUP BY batch_no
