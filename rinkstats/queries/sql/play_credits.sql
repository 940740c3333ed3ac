SELECT c.*,
       CASE WHEN c.player_id IS NULL THEN 'no_player'
            WHEN s.player_id IS NOT NULL THEN 'credited'
            WHEN g.player_id IS NOT NULL THEN 'goalie'
            ELSE 'not_listed' END AS status
FROM awarded_credits c
LEFT JOIN skater_lines s ON s.game_id = c.game_id AND s.player_id = c.player_id
LEFT JOIN goalie_lines g ON g.game_id = c.game_id AND g.player_id = c.player_id
