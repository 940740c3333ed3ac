SELECT goal_id, game_id, scorer_id AS player_id, goal_type, count(*) AS assists,
       min(a.player_id) FILTER (assist_type = 'primary') AS primary_player_id
FROM assists_with_goal a
GROUP BY goal_id, game_id, scorer_id, goal_type
