SELECT s.event_id, CASE WHEN c.event_id IS NULL THEN 'missing' ELSE 'different' END AS finding,
    CASE WHEN c.event_id IS NULL THEN '' ELSE concat_ws(',',
        CASE WHEN s.team_id IS DISTINCT FROM c.team_id THEN 'team_id' END,
        CASE WHEN s.event_start_time IS DISTINCT FROM c.event_start_time THEN 'event_start' END,
        CASE WHEN s.event_end_time IS DISTINCT FROM c.event_end_time THEN 'event_end' END,
        CASE WHEN s.latitude IS DISTINCT FROM c.latitude THEN 'latitude' END,
        CASE WHEN s.longitude IS DISTINCT FROM c.longitude THEN 'longitude' END,
        CASE WHEN s.created_time IS DISTINCT FROM c.created_time THEN 'created_at' END
    ) END AS differing_columns
FROM extracted_events s LEFT JOIN one_event c ON s.event_id = c.event_id
WHERE extracted_at = (SELECT max(extracted_at) FROM event_extracts)
    AND (finding = 'missing' OR differing_columns <> '')
