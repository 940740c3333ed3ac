SELECT player_id, first_name, last_name, current_team_abbrev, team_name
FROM profile_players LEFT JOIN load_teams ON team_abbrev = current_team_abbrev
