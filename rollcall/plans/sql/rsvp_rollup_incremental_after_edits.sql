SELECT * EXCLUDE (run)
FROM (
    SELECT *, 1 AS run FROM rollup_of(staged_rsvps)
    UNION ALL
    SELECT *, 2 FROM rollup_of(staged_changed_rsvps)
    WHERE responded_date >= (SELECT max(responded_date) FROM staged_rsvps)
        OR (SELECT max(responded_date) FROM staged_rsvps) IS NULL
)
QUALIFY row_number() OVER (PARTITION BY event_id, responded_date ORDER BY run DESC) = 1
