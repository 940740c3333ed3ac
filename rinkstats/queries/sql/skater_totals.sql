SELECT player_id, count(*) AS games_played, sum(coalesce(toi, 0))::BIGINT AS toi,
       sum(penalty_minutes)::BIGINT AS penalty_minutes, sum(faceoff_wins)::BIGINT AS faceoff_wins,
       sum(faceoff_losses)::BIGINT AS faceoff_losses, sum(shots)::BIGINT AS shots_on_goal,
       sum(hits)::BIGINT AS hits, sum(blocks)::BIGINT AS blocks
FROM skater_game_stats
GROUP BY ALL
