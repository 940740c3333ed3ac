SELECT l.player_id, game_id, game_date, ingest_seq AS profile_seq,
       currentTeamAbbrev AS profile_team, weightInPounds AS weight_lbs,
       currentTeamAbbrev = team_abbrev AS same_team
FROM skater_lines l
JOIN project_games USING (game_id)
LEFT JOIN valid_profiles p ON p.player_id = l.player_id AND fetched_at::DATE <= game_date
QUALIFY row_number() OVER (PARTITION BY l.player_id, game_id
                           ORDER BY fetched_at DESC, ingest_seq DESC) = 1
