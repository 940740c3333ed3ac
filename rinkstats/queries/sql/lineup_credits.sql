SELECT * FROM awarded_credits SEMI JOIN skater_lines USING (game_id, player_id)
