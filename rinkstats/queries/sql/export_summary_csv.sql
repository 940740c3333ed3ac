SELECT * REPLACE (nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
                  nullif(team_name, '') AS team_name, nullif(position, '') AS position)
FROM player_summary
