SELECT g.* REPLACE (s.home_score AS home_score, s.away_score AS away_score)
FROM project_games g JOIN game_scores s USING (game_id)
WHERE g.game_date < DATE '2026-03-31'
  AND game_id IN (SELECT game_id FROM game_bundles WHERE status = 'complete')
  AND game_id IN (SELECT game_id FROM game_manifest WHERE season = '20252026')
