-- Each complete game between two different teams, once from each side.
SELECT game_id, unnest([home_team_abbrev, away_team_abbrev]) AS team_abbrev
FROM project_games JOIN game_bundles USING (game_id)
WHERE status = 'complete' AND home_team_abbrev <> away_team_abbrev
