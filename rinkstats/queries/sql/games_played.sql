SELECT player_id, count(DISTINCT game_id) AS games_played FROM skater_lines GROUP BY ALL
