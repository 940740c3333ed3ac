SELECT player_id, first_name, last_name, coalesce(goals, 0) AS goals
FROM profile_players LEFT JOIN goal_totals USING (player_id)
