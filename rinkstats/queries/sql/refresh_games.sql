SELECT *, DATE '2026-03-31' AS last_date FROM loadable_games SEMI JOIN pending_games USING (game_id)
