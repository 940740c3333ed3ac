SELECT *,
       (SELECT count(*) FROM extract_goals g
        WHERE g.game_id = l.game_id AND g.player_id = l.player_id) AS goals,
       (SELECT count(*) FROM assists_with_goal a
        WHERE a.game_id = l.game_id AND a.player_id = l.player_id) AS assists
FROM skater_lines l
