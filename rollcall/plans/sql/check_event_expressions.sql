SELECT rule_name, event_id, event_start_time, event_end_time, created_time, latitude, longitude
FROM (
    SELECT *, unnest([
        CASE WHEN event_end_time < event_start_time THEN 'ends_after_start' END,
        CASE WHEN created_time > event_start_time THEN 'created_before_start' END,
        CASE WHEN abs(latitude) > 90 THEN 'latitude_in_range' END,
        CASE WHEN abs(longitude) > 180 THEN 'longitude_in_range' END
    ]) AS rule_name
    FROM staged_events
)
WHERE rule_name IS NOT NULL
