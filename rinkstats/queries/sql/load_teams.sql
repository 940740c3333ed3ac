SELECT * FROM project_teams
UNION ALL
SELECT * FROM stored_teams ANTI JOIN project_teams USING (team_abbrev)
