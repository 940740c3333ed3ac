WITH parents AS (
    SELECT (SELECT list(team_abbrev) FROM load_teams) AS teams,
           (SELECT list(player_id::VARCHAR) FROM profile_players) AS players,
           (SELECT list(game_id::VARCHAR) FROM project_games) AS games,
           (SELECT list(goal_id) FROM extract_goals) AS goals),
keys AS (SELECT parent, unnest(ids) AS id FROM parents UNPIVOT (ids FOR parent IN (COLUMNS(*)))),
children(child_table, child_column, parent, ids) AS (
    SELECT 'players', 'current_team_abbrev', 'teams', list(current_team_abbrev) FROM profile_players
    UNION ALL SELECT 'games', 'home_team_abbrev', 'teams', list(home_team_abbrev) FROM project_games
    UNION ALL SELECT 'games', 'away_team_abbrev', 'teams', list(away_team_abbrev) FROM project_games
    UNION ALL SELECT 'goals', 'game_id', 'games', list(game_id) FROM extract_goals
    UNION ALL SELECT 'goals', 'player_id', 'players', list(player_id) FROM extract_goals
    UNION ALL SELECT 'goals', 'goalie_id', 'players', list(goalie_id) FROM extract_goals
    UNION ALL SELECT 'assists', 'player_id', 'players', list(player_id) FROM extract_assists
    UNION ALL SELECT 'assists', 'goal_id', 'goals', list(goal_id) FROM extract_assists
    UNION ALL SELECT 'skater_game_stats', 'player_id', 'players', list(player_id) FROM skater_lines
    UNION ALL SELECT 'skater_game_stats', 'game_id', 'games', list(game_id) FROM skater_lines
    UNION ALL SELECT 'skater_game_stats', 'team_abbrev', 'teams', list(team_abbrev)
              FROM skater_lines
    UNION ALL SELECT 'goalie_game_stats', 'player_id', 'players', list(player_id) FROM goalie_lines
    UNION ALL SELECT 'goalie_game_stats', 'game_id', 'games', list(game_id) FROM goalie_lines
    UNION ALL SELECT 'goalie_game_stats', 'team_abbrev', 'teams', list(team_abbrev)
              FROM goalie_lines)
SELECT child_table, child_column, count(c.id) AS checked_rows,
       count(c.id) FILTER (k.id IS NULL) AS orphan_rows,
       count(DISTINCT c.id) FILTER (k.id IS NULL) AS orphan_values
FROM (SELECT * EXCLUDE (ids), unnest(coalesce(ids, [NULL])) AS id FROM children) c
LEFT JOIN keys k ON k.parent = c.parent AND k.id = c.id
GROUP BY 1, 2
