WITH loaded AS (
    SELECT game_id FROM backfill_season
    UNION
    SELECT game_id FROM scheduled_games SEMI JOIN loadable_games USING (game_id)
    WHERE sched_date BETWEEN DATE '2026-01-31' AND DATE '2026-03-31'),
synced AS (
    SELECT * FROM profile_players
    WHERE player_id IN (SELECT player_id FROM lineups SEMI JOIN loaded USING (game_id))),
people AS (
    SELECT * FROM synced UNION ALL SELECT * FROM load_players ANTI JOIN synced USING (player_id)),
played AS (
    SELECT player_id, count(*) AS games, sum(penalty_minutes)::BIGINT AS penalty_minutes,
           sum(faceoff_wins)::BIGINT AS faceoff_wins, sum(faceoff_losses)::BIGINT AS faceoff_losses,
           sum(shots)::BIGINT AS shots_on_goal, sum(hits)::BIGINT AS hits,
           sum(blocks)::BIGINT AS blocks
    FROM skater_game_stats SEMI JOIN loaded USING (game_id) GROUP BY ALL),
scored AS (
    SELECT player_id, sum(goals)::BIGINT AS n, sum(power_play_goals)::BIGINT AS power_play,
           sum(short_handed_goals)::BIGINT AS short_handed, count(*) FILTER (hattrick) AS tricks
    FROM goals_per_game SEMI JOIN loaded USING (game_id) GROUP BY ALL),
helped AS (
    SELECT player_id, count(*) AS n, count(*) FILTER (goal_type = 'powerplay') AS power_play,
           count(*) FILTER (goal_type = 'short handed') AS short_handed
    FROM assists_with_goal SEMI JOIN loaded USING (game_id) GROUP BY ALL)
SELECT player_id, first_name, last_name, team_name, position_code AS position,
       weight_lbs AS weight, height_inches AS height, coalesce(games, 0) AS games_played,
       coalesce(scored.n, 0) AS goals, coalesce(helped.n, 0) AS assists,
       coalesce(scored.power_play, 0) AS power_play_goals,
       coalesce(scored.short_handed, 0) AS short_handed_goals,
       coalesce(helped.power_play, 0) AS power_play_assists,
       coalesce(helped.short_handed, 0) AS short_handed_assists,
       penalty_minutes, faceoff_wins, faceoff_losses, coalesce(tricks, 0) AS hattricks,
       shots_on_goal, hits, blocks
FROM people
LEFT JOIN load_teams ON team_abbrev = current_team_abbrev
LEFT JOIN played USING (player_id)
LEFT JOIN scored USING (player_id)
LEFT JOIN helped USING (player_id)
WHERE position_code <> 'G'
