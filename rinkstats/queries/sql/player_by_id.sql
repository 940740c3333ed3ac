SELECT first_name, last_name FROM stored_players WHERE player_id = 5100001
