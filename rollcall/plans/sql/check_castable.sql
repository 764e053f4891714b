SELECT line_id, column_name, file_name, target_type, cell AS raw_value
FROM upload_cells
JOIN (VALUES
    ('teams.csv', 'created_at', 'timestamp'),
    ('memberships.csv', 'joined_at', 'timestamp'),
    ('team_events.csv', 'event_start', 'timestamp'),
    ('team_events.csv', 'event_end', 'timestamp'),
    ('team_events.csv', 'created_at', 'timestamp'),
    ('team_events.csv', 'latitude', 'double'),
    ('team_events.csv', 'longitude', 'double'),
    ('event_rsvps.csv', 'rsvp_status', 'int'),
    ('event_rsvps.csv', 'responded_at', 'timestamp')
) typed(file_name, column_name, target_type) USING (file_name, column_name)
WHERE cell IS NOT NULL AND NOT CASE target_type
    WHEN 'timestamp' THEN read_time(cell) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(cell, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
    ELSE regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL
END
