SELECT player_id, count(DISTINCT game_id) AS games,
       player_id NOT IN (SELECT player_id FROM stored_players) AS is_new,
       player_id IN (SELECT player_id FROM profile_players) AS has_profile
FROM lineups
GROUP BY player_id
