SELECT player_id, first_name, last_name, coalesce(games_played, 0) AS games_played,
       t.* EXCLUDE (player_id, games_played)
FROM profile_players LEFT JOIN skater_totals t USING (player_id)
