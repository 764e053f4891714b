SELECT * FROM staged_teams
