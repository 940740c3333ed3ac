WITH goals AS (
    SELECT game_id || '_' || g.eventId AS goal_id, g FROM story_entries WHERE is_current),
offered(table_name, key, lacks) AS (
    (SELECT 'teams', [abbr], MAP {'team_abbrev': abbr IS NULL, 'team_name': name IS NULL}
     FROM team_feed QUALIFY row_number() OVER (PARTITION BY abbr ORDER BY ingest_seq DESC) = 1)
    UNION ALL
    (SELECT 'players', [player_id::VARCHAR],
            MAP {'first_name': firstName.default IS NULL, 'last_name': lastName.default IS NULL}
     FROM profile_feed
     QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY ingest_seq DESC) = 1)
    UNION ALL
    SELECT 'games', [game_id::VARCHAR],
           MAP {'game_date': game_date IS NULL, 'home_team_abbrev': home_team_abbrev IS NULL,
                'away_team_abbrev': away_team_abbrev IS NULL}
    FROM current_boxscores
    UNION ALL
    SELECT 'goals', [goal_id], MAP {'goal_id': goal_id IS NULL, 'player_id': g.playerId IS NULL}
    FROM goals
    UNION ALL
    SELECT 'assists', [a.playerId::VARCHAR, goal_id],
           MAP {'player_id': a.playerId IS NULL, 'goal_id': goal_id IS NULL}
    FROM (SELECT goal_id, unnest(g.assists) AS a FROM goals)
    UNION ALL
    SELECT 'skater_game_stats', [s.playerId, game_id]::VARCHAR[],
           MAP {'player_id': s.playerId IS NULL}
    FROM skater_entries
    UNION ALL
    SELECT 'goalie_game_stats', [g.playerId, game_id]::VARCHAR[],
           MAP {'player_id': g.playerId IS NULL}
    FROM goalie_entries
    UNION ALL
    SELECT 'last_update', [update_type], MAP {'update_type': update_type IS NULL} FROM last_update),
by_key AS (
    SELECT table_name, key, count(*) AS entries, list(lacks) AS lacking,
           count(*) FILTER (list_bool_or(map_values(lacks))) AS incomplete_rows
    FROM offered GROUP BY table_name, key)
SELECT table_name, array_to_string([coalesce(v, '') FOR v IN key], '|') AS row_key, entries,
       incomplete_rows,
       coalesce(array_to_string(
           [c FOR c IN map_keys(lacking[1]) IF list_bool_or([m[c] FOR m IN lacking])], ', '), ''
       ) AS missing
FROM by_key
WHERE entries > 1 OR incomplete_rows > 0
