SELECT *, 3600 * (goals + assists) / nullif(toi, 0) AS points_per_60
FROM (SELECT player_id, team_abbrev, count(*) AS games, sum(goals)::BIGINT AS goals,
             sum(assists)::BIGINT AS assists, sum(shots)::BIGINT AS shots,
             sum(plus_minus)::BIGINT AS plus_minus, sum(coalesce(toi, 0))::BIGINT AS toi
      FROM skater_games WHERE team_abbrev IS NOT NULL GROUP BY ALL)
