SELECT CAST(date_trunc('week', responded_time) AS DATE) AS week_start,
    count(DISTINCT membership_id) FILTER (
        date_trunc('week', joined_time) = date_trunc('week', responded_time)
    ) AS new_members,
    count(DISTINCT membership_id) - new_members AS returning_members
FROM staged_rsvps JOIN joinings USING (membership_id)
WHERE date_trunc('week', joined_time) <= date_trunc('week', responded_time)
GROUP BY week_start
