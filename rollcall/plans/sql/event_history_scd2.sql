SELECT * FROM event_history
