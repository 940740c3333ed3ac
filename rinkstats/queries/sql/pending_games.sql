SELECT * FROM scheduled_games
WHERE game_id IS NOT NULL AND sched_date <= DATE '2026-03-31'
  AND sched_date > (SELECT last_date FROM last_update WHERE update_type = 'game_update')
