SELECT game_id, player_id, penalty_minutes FROM skater_game_stats
