SELECT * FROM roster_players
UNION ALL
SELECT * FROM stored_players ANTI JOIN roster_players USING (player_id)
