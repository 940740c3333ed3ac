SELECT player_id, count(*) FILTER (goal_type = 'powerplay') AS power_play_goals,
       count(*) FILTER (goal_type = 'short handed') AS short_handed_goals
FROM extract_goals
GROUP BY ALL
