-- Rows are only appended, so a run's mark is the latest date that the run before it could see.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
        AS run_time
),
marks AS (
    SELECT run_time, lag(max(responded_date)) OVER (ORDER BY run_time) AS mark
    FROM runs LEFT JOIN staged_rsvps ON loaded_at <= run_time
    GROUP BY run_time
),
batches AS (
    SELECT run_time, event_id, responded_date, count(*) AS rows_read,
        count(*) FILTER (rsvp_status_code = 1) AS accepted,
        lag(accepted) OVER (PARTITION BY event_id, responded_date ORDER BY run_time) AS was_accepted
    FROM marks JOIN staged_rsvps
        ON loaded_at <= run_time AND (mark IS NULL OR responded_date >= mark)
    GROUP BY run_time, event_id, responded_date
),
effects AS (
    SELECT run_time, mark, coalesce(sum(rows_read), 0) AS rows_read,
        count(accepted) - count(was_accepted) AS keys_inserted,
        count(was_accepted) AS keys_replaced,
        coalesce(sum(accepted - coalesce(was_accepted, 0)), 0) AS accepted_added
    FROM marks LEFT JOIN batches USING (run_time)
    GROUP BY run_time, mark
)
SELECT run_time, mark, CAST(rows_read AS BIGINT) AS rows_read, keys_inserted, keys_replaced,
    CAST(sum(keys_inserted) OVER (ORDER BY run_time) AS BIGINT) AS stored_rows,
    CAST(sum(accepted_added) OVER (ORDER BY run_time) AS BIGINT) AS stored_accepted
FROM effects
