SELECT g.playerId AS player_id, game_id, coalesce(g.starter, false) AS started,
       coalesce(g.saves, 0) AS saves, coalesce(g.goalsAgainst, 0) AS goals_allowed,
       coalesce(g.shotsAgainst, 0) AS shots_against, team_abbrev
FROM goalie_entries
WHERE g.playerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, g.playerId
                           ORDER BY list_number DESC, place DESC) = 1
