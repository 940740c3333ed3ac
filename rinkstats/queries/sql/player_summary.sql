SELECT first_name, last_name, team_name, position_code AS position, weight_lbs AS weight,
       height_inches AS height, coalesce(games_played, 0) AS games_played,
       coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
       coalesce(power_play_goals, 0) AS power_play_goals,
       coalesce(short_handed_goals, 0) AS short_handed_goals,
       coalesce(power_play_assists, 0) AS power_play_assists,
       coalesce(short_handed_assists, 0) AS short_handed_assists,
       penalty_minutes, faceoff_wins, faceoff_losses, coalesce(h.hattricks, 0) AS hattricks,
       shots_on_goal, hits, blocks
FROM skaters_only
LEFT JOIN load_teams ON team_abbrev = current_team_abbrev
LEFT JOIN skater_totals USING (player_id)
LEFT JOIN goal_totals USING (player_id)
LEFT JOIN special_teams_goals USING (player_id)
LEFT JOIN hattricks h USING (player_id)
LEFT JOIN assist_totals USING (player_id)
LEFT JOIN special_teams_assists USING (player_id)
