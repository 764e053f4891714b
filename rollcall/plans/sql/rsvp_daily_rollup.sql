SELECT * FROM rollup_of(staged_rsvps)
