SELECT *, DATE '2026-01-30' AS last_date FROM loadable_games
WHERE game_date < DATE '2026-01-31'
  AND game_id IN (SELECT game_id FROM game_manifest WHERE season = '20252026')
