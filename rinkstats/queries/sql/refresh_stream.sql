WITH days AS (
    SELECT * FROM schedule_feed
    WHERE sched_date <= DATE '2026-03-31'
      AND sched_date > (SELECT last_date FROM last_update WHERE update_type = 'game_update'))
SELECT *, (SELECT max(sched_date) FROM days) AS last_date FROM loadable_games
WHERE game_id IN (SELECT unnest(games).id FROM days)
