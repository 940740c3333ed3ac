SELECT * FROM profile_players
UNION ALL
SELECT * FROM stored_players ANTI JOIN profile_players USING (player_id)
