SELECT game_id, player_id, blocks FROM skater_game_stats
