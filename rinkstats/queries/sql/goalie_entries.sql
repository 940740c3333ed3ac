SELECT game_id, team_abbrev, list_number,
       unnest(goalies) AS g, generate_subscripts(goalies, 1) AS place
FROM (SELECT game_id, 1, away_team_abbrev, away.goalies FROM current_boxscores
      UNION ALL SELECT game_id, 2, home_team_abbrev, home.goalies FROM current_boxscores
     ) AS lists(game_id, list_number, team_abbrev, goalies)
