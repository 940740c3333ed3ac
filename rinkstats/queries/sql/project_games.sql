SELECT game_id, game_date, home_team_abbrev, away_team_abbrev, NULL::INT AS home_score,
       NULL::INT AS away_score, ending <> 'REG' AS ot, ending = 'SHO' AS shootout
FROM current_boxscores
WHERE game_date IS NOT NULL AND home_team_abbrev IS NOT NULL AND away_team_abbrev IS NOT NULL
  AND ending IS NOT NULL
