WITH counted AS (
    SELECT * FROM staged_rsvps
    WHERE loaded_at < TIMESTAMP '2024-11-01 00:00:00'
        OR responded_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-27'
)
SELECT * FROM rollup_of(counted)
