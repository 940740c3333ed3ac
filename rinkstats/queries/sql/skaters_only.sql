SELECT * FROM profile_players WHERE position_code <> 'G'
