SELECT * FROM changed_rsvps
