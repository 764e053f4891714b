WITH last_runs AS (
    SELECT responded_date AS refreshed_date, max(CASE
        WHEN loaded_at <= TIMESTAMP '2024-10-01' THEN 1
        WHEN loaded_at <= TIMESTAMP '2024-11-01' THEN 2
        WHEN loaded_at <= TIMESTAMP '2024-12-01' THEN 3
        ELSE 4 END) AS refreshed_run
    FROM staged_rsvps GROUP BY ALL
)
SELECT * EXCLUDE (refreshed_date)
FROM rollup_of(staged_rsvps) JOIN last_runs ON responded_date IS NOT DISTINCT FROM refreshed_date
