SELECT player_id, game_id, count(*) AS goals,
       count(*) FILTER (goal_type = 'powerplay') AS power_play_goals,
       count(*) FILTER (goal_type = 'short handed') AS short_handed_goals, count(*) >= 3 AS hattrick
FROM extract_goals
GROUP BY player_id, game_id
