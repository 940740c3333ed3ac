SELECT a.player_id, goal_id, assist_type, game_id, g.player_id AS scorer_id, goal_type
FROM extract_assists a JOIN extract_goals g USING (goal_id)
