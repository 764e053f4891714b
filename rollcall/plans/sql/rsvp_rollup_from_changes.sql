SELECT * FROM rollup_of(staged_changed_rsvps)
