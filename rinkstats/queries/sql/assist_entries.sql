SELECT * FROM (SELECT *, unnest(g.assists).playerId AS player_id,
                      generate_subscripts(g.assists, 1) AS place
               FROM goal_entries)
WHERE player_id IS NOT NULL
