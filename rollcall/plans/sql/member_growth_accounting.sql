WITH active AS (
    SELECT *, min(week) OVER (PARTITION BY membership_id) AS first_week
    FROM (
        SELECT DISTINCT membership_id, CAST(date_trunc('week', responded_time) AS DATE) AS week
        FROM staged_rsvps
        WHERE membership_id IS NOT NULL AND rsvp_status IN (1, 2) AND responded_time IS NOT NULL
    )
)
SELECT coalesce(this.week, previous.week + 7) AS week_start, count(this.week) AS active_members,
    count(*) FILTER (this.week = this.first_week) AS first_time,
    count(*) FILTER (this.week IS NOT NULL AND previous.week IS NOT NULL) AS retained,
    count(*) FILTER (this.week > this.first_week AND previous.week IS NULL) AS revived,
    count(*) FILTER (this.week IS NULL) AS lapsed
FROM active this FULL JOIN active previous
    ON this.membership_id = previous.membership_id AND this.week = previous.week + 7
GROUP BY week_start
