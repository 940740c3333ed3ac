SELECT game_id, game_date, ot, winner, home_team_abbrev AS team_abbrev,
       away_team_abbrev AS opponent, home_score AS scored, away_score AS conceded
FROM game_scores WHERE home_team_abbrev <> away_team_abbrev
UNION ALL
SELECT game_id, game_date, ot, winner, away_team_abbrev, home_team_abbrev, away_score, home_score
FROM game_scores WHERE home_team_abbrev <> away_team_abbrev
