SELECT * FROM staged_events
