WITH placed AS (
    SELECT coalesce(conference, '(unknown)') AS c, coalesce(division, '(unknown)') AS d,
           coalesce(team_abbrev, '(unknown)') AS t, goal_type, player_id
    FROM team_goals LEFT JOIN load_teams USING (team_abbrev)),
levels(level, conference, division, team_abbrev, goal_type, player_id) AS (
    SELECT 'team', c, d, t, goal_type, player_id FROM placed
    UNION ALL SELECT 'division', c, d, '(all)', goal_type, player_id FROM placed
    UNION ALL SELECT 'conference', c, '(all)', '(all)', goal_type, player_id FROM placed
    UNION ALL SELECT 'all', '(all)', '(all)', '(all)', goal_type, player_id FROM placed)
SELECT level, conference, division, team_abbrev, count(*) AS goals,
       count(*) FILTER (goal_type = 'powerplay') AS power_play_goals,
       count(*) FILTER (goal_type = 'short handed') AS short_handed_goals,
       count(DISTINCT player_id) AS scorers
FROM levels
GROUP BY 1, 2, 3, 4
