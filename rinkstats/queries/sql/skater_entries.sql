SELECT game_id, team_abbrev, list_number,
       unnest(skaters) AS s, generate_subscripts(skaters, 1) AS place
FROM (SELECT game_id, 1, away_team_abbrev, away.forwards FROM current_boxscores
      UNION ALL SELECT game_id, 2, away_team_abbrev, away.defense FROM current_boxscores
      UNION ALL SELECT game_id, 3, home_team_abbrev, home.forwards FROM current_boxscores
      UNION ALL SELECT game_id, 4, home_team_abbrev, home.defense FROM current_boxscores
     ) AS lists(game_id, list_number, team_abbrev, skaters)
