-- What a load stores of each game whose documents are complete.
SELECT game_id, game_date,
       (SELECT count(*) FROM skater_lines r WHERE r.game_id = g.game_id) AS skaters,
       (SELECT count(*) FROM goalie_lines r WHERE r.game_id = g.game_id) AS goalies,
       (SELECT count(*) FROM extract_goals r WHERE r.game_id = g.game_id) AS goals,
       (SELECT count(*) FROM assists_with_goal r WHERE r.game_id = g.game_id) AS assists,
       (SELECT coalesce(sum(shots), 0)::BIGINT FROM skater_game_stats r
        WHERE r.game_id = g.game_id) AS shots,
       (SELECT coalesce(sum(hits), 0)::BIGINT FROM skater_game_stats r
        WHERE r.game_id = g.game_id) AS hits,
       (SELECT count(DISTINCT player_id) FROM lineups r SEMI JOIN sync_players USING (player_id)
        WHERE r.game_id = g.game_id) AS known_players
FROM project_games g
WHERE game_id IN (SELECT game_id FROM game_bundles WHERE status = 'complete')
