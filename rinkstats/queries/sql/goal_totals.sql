SELECT player_id, count(DISTINCT goal_id) AS goals FROM extract_goals GROUP BY ALL
