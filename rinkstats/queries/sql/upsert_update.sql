SELECT t.* EXCLUDE (logo_url), s.logo_url
FROM load_teams t LEFT JOIN stored_teams s USING (team_abbrev)
