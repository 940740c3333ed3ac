SELECT player_id, game_id, toi, coalesce(faceoff_wins, 0) AS faceoff_wins,
       coalesce(faceoff_losses, 0) AS faceoff_losses, coalesce(hits, 0) AS hits,
       coalesce(blocks, 0) AS blocks, coalesce(penalty_minutes, 0) AS penalty_minutes,
       shots, plus_minus, team_abbrev
FROM skater_lines LEFT JOIN stream_play_counters USING (game_id, player_id)
