SELECT game_id, winner, goal_id, player_id, period
FROM game_scores JOIN team_goals USING (game_id)
WHERE team_abbrev = winner
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY period, time_in_period NULLS LAST, goal_id)
        = least(home_score, away_score) + 1
