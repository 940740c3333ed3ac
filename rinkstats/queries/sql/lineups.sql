SELECT player_id, game_id, team_abbrev FROM skater_lines
UNION ALL
SELECT player_id, game_id, team_abbrev FROM goalie_lines
