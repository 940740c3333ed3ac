WITH written(table_name, row_key) AS (
    SELECT 'players', p.id::VARCHAR FROM accepted_roster_entries
    UNION ALL SELECT 'skater_game_stats', s.playerId || '|' || game_id FROM skater_entries
    UNION ALL SELECT 'goalie_game_stats', g.playerId || '|' || game_id FROM goalie_entries
    UNION ALL SELECT 'goals', goal_id FROM goal_entries WHERE is_current
    UNION ALL SELECT 'assists', player_id || '|' || goal_id FROM assist_entries WHERE is_current)
SELECT table_name, row_key, count(*) AS entries
FROM written
WHERE row_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
