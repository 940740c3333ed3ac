SELECT player_id, first_name, last_name, coalesce(h.hattricks, 0) AS hattricks
FROM profile_players LEFT JOIN hattricks h USING (player_id)
