SELECT player_id, coalesce(g.goals, 0) AS goals, coalesce(a.assists, 0) AS assists,
       coalesce(g.goals, 0) + coalesce(a.assists, 0) AS points
FROM goal_totals g FULL JOIN assist_totals a USING (player_id)
