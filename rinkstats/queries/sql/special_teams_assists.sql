SELECT player_id, count(*) FILTER (goal_type = 'powerplay') AS power_play_assists,
       count(*) FILTER (goal_type = 'short handed') AS short_handed_assists
FROM assists_with_goal
GROUP BY ALL
