SELECT * EXCLUDE (rsvp_status, loaded_at) FROM staged_rsvps
