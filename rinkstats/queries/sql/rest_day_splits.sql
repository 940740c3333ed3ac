SELECT team_abbrev, least(rest, 4)::INT AS days_since, count(*) AS games,
       count(*) FILTER (winner = team_abbrev) AS wins, sum(scored)::BIGINT AS goals_for,
       sum(conceded)::BIGINT AS goals_against
FROM (SELECT *, game_date - lag(game_date) OVER (PARTITION BY team_abbrev
                                                 ORDER BY game_date, game_id) AS rest
      FROM team_games)
WHERE rest IS NOT NULL
GROUP BY 1, 2
