SELECT * FROM load_players
