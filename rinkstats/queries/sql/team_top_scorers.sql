SELECT team_abbrev,
       row_number() OVER (PARTITION BY team_abbrev
                          ORDER BY goals + assists DESC, goals DESC, player_id)::INT AS place,
       player_id, first_name, last_name, goals, goals + assists AS points
FROM player_team_splits LEFT JOIN profile_players USING (player_id)
QUALIFY place <= 3
