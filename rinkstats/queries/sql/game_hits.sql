SELECT game_id, player_id, hits FROM skater_game_stats
