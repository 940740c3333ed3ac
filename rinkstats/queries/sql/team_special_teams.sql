WITH events AS (
    SELECT game_id, 'penalty' AS kind, committed_by_player_id AS player_id FROM unnest_plays
    WHERE play_type = 'penalty' AND duration IN (2, 4, 5)
    UNION ALL
    SELECT game_id, 'goal', player_id FROM extract_goals WHERE goal_type = 'powerplay'),
owned AS (
    SELECT game_id, kind, coalesce(s.team_abbrev, g.team_abbrev) AS team
    FROM events
    LEFT JOIN skater_lines s USING (game_id, player_id)
    LEFT JOIN goalie_lines g USING (game_id, player_id))
SELECT team_abbrev, count(DISTINCT game_id) AS games,
       count(*) FILTER (kind = 'penalty' AND team <> team_abbrev) AS power_plays,
       count(*) FILTER (kind = 'penalty' AND team = team_abbrev) AS times_short,
       count(*) FILTER (kind = 'goal' AND team = team_abbrev) AS power_play_goals,
       count(*) FILTER (kind = 'goal' AND team <> team_abbrev) AS power_play_goals_against,
       power_play_goals / nullif(power_plays, 0) AS power_play_pct,
       1 - power_play_goals_against / nullif(times_short, 0) AS penalty_kill_pct
FROM complete_sides LEFT JOIN owned USING (game_id)
GROUP BY team_abbrev
