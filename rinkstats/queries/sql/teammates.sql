SELECT DISTINCT a.player_id, b.player_id AS teammate
FROM lineups a JOIN lineups b USING (game_id, team_abbrev)
