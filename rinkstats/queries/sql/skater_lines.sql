SELECT s.playerId AS player_id, game_id,
       CASE WHEN s.toi IS NULL THEN 0
            WHEN regexp_full_match(s.toi, '\d{1,6}') THEN try_cast(s.toi AS INT)
            WHEN regexp_full_match(s.toi, '\d{1,4}:[0-5]\d')
            THEN try_cast(split_part(s.toi, ':', 1) AS INT) * 60
                 + try_cast(split_part(s.toi, ':', 2) AS INT) END AS toi,
       coalesce(s.sog, 0) AS shots, coalesce(s.plusMinus, 0) AS plus_minus, team_abbrev
FROM skater_entries
WHERE s.playerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, s.playerId
                           ORDER BY list_number DESC, place DESC) = 1
