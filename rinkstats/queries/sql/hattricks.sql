SELECT player_id, count(*) FILTER (hattrick) AS hattricks FROM goals_per_game GROUP BY ALL
