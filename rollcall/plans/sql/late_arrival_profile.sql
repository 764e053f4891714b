SELECT CAST(CAST(loaded_at AS DATE) - responded_date AS INTEGER) AS delay_days,
    count(*) AS rsvp_count, count(DISTINCT (event_id, responded_date)) AS rollup_keys,
    sum(rsvp_count) OVER (ORDER BY delay_days) / sum(rsvp_count) OVER () AS cumulative_share
FROM staged_rsvps
WHERE responded_date IS NOT NULL
GROUP BY delay_days
