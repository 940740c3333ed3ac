SELECT sched_date, count(game_id) AS scheduled, count(*) FILTER (status = 'complete') AS loadable,
       count(*) FILTER (game_date <> sched_date) AS moved,
       count(game_id) FILTER (game_id NOT IN (SELECT game_id FROM game_manifest)) AS not_in_manifest
FROM (SELECT DISTINCT sched_date FROM schedule_feed)
LEFT JOIN scheduled_games USING (sched_date)
LEFT JOIN game_bundles USING (game_id)
LEFT JOIN project_games USING (game_id)
GROUP BY sched_date
