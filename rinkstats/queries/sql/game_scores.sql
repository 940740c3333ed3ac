SELECT *, CASE WHEN home_score > away_score THEN home_team_abbrev
               WHEN home_score < away_score THEN away_team_abbrev END AS winner
FROM (SELECT game_id, game_date, home_team_abbrev, away_team_abbrev, ot,
             count(*) FILTER (team_abbrev = home_team_abbrev)::INT AS home_score,
             count(*) FILTER (team_abbrev = away_team_abbrev)::INT AS away_score,
             count(*) FILTER (NOT dressed)::INT AS unassigned_goals
      FROM project_games LEFT JOIN team_goals USING (game_id)
      GROUP BY 1, 2, 3, 4, 5)
