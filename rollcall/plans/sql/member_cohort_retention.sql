WITH cohorts AS (
    SELECT membership_id, CAST(date_trunc('month', joined_time) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM joinings
)
SELECT cohort_month,
    CAST(date_diff('month', cohort_month, responded_date) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT membership_id) AS active_members, active_members / cohort_size AS retention_rate
FROM cohorts JOIN staged_rsvps USING (membership_id)
WHERE rsvp_status IN (1, 2) AND responded_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
