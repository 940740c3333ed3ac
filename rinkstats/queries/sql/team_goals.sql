SELECT g.*, l.team_abbrev, l.player_id IS NOT NULL AS dressed
FROM extract_goals g LEFT JOIN skater_lines l ON l.game_id = g.game_id AND l.player_id = g.player_id
