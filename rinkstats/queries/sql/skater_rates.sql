SELECT player_id, count(*) AS games, avg(coalesce(toi, 0)) AS toi_per_game,
       avg(shots) AS shots_per_game, avg(hits) AS hits_per_game, avg(blocks) AS blocks_per_game,
       avg(penalty_minutes) AS penalty_minutes_per_game,
       avg(faceoff_wins + faceoff_losses) AS faceoffs_per_game,
       sum(faceoff_wins) / nullif(sum(faceoff_wins + faceoff_losses), 0) AS faceoff_pct
FROM skater_game_stats
GROUP BY ALL
