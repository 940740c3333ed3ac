SELECT game_id, player_id, faceoff_wins, faceoff_losses FROM skater_game_stats
