SELECT * FROM project_games WHERE game_date < DATE '2026-01-31'
