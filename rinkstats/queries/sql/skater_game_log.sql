SELECT player_id, game_id, game_date, (row_number() OVER played)::INT AS game_number,
       goals + assists AS points, (sum(goals + assists) OVER played)::BIGINT AS season_points,
       (sum(goals + assists) OVER (played ROWS 4 PRECEDING))::BIGINT AS last5_points,
       (sum(shots) OVER (played ROWS 4 PRECEDING))::BIGINT AS last5_shots
FROM skater_games JOIN project_games USING (game_id)
WINDOW played AS (PARTITION BY player_id ORDER BY game_date, game_id)
