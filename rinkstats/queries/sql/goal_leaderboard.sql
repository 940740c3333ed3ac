SELECT player_id,
       row_number() OVER (ORDER BY goals DESC, last_name, first_name, player_id) AS place,
       first_name, last_name, goals
FROM players_with_goals SEMI JOIN skaters_only USING (player_id)
