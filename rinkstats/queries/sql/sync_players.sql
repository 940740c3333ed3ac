WITH dressed AS (SELECT * FROM profile_players SEMI JOIN lineups USING (player_id))
SELECT * FROM dressed
UNION ALL
SELECT * FROM stored_players ANTI JOIN dressed USING (player_id)
