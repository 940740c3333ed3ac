SELECT scorer_id, player_id AS assister_id, count(*) AS goals,
       count(*) FILTER (assist_type = 'primary') AS primary_assists,
       count(DISTINCT game_id) AS games
FROM assists_with_goal
WHERE scorer_id <> player_id
GROUP BY ALL
