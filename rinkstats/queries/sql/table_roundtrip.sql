WITH profiled(table_name, column_name, facts) AS (
    SELECT 'teams', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM load_teams) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'players', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM profile_players) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'games', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM project_games) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'goals', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM extract_goals) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'assists', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM extract_assists) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'skater_game_stats', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM skater_game_stats) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'goalie_game_stats', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM goalie_lines) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'last_update', *
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) AS '\0'
          FROM last_update) UNPIVOT (facts FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name,
       CASE facts[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(facts[1]) END AS data_type,
       facts[2] AS row_count, facts[2] - facts[3] AS null_count
FROM profiled
