SELECT last_date,
       (SELECT count(DISTINCT sched_date) FROM pending_games) AS pending_days,
       (SELECT count(DISTINCT game_id) FROM pending_games) AS pending_games
FROM last_update
WHERE update_type = 'game_update'
