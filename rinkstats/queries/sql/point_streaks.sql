WITH scoring AS (
    SELECT *, game_number - row_number() OVER (PARTITION BY player_id ORDER BY game_number) AS gap
    FROM skater_game_log WHERE points > 0)
SELECT player_id, count(*) AS games, sum(points)::BIGINT AS points, min(game_date) AS start_date,
       max(game_date) AS end_date, max(game_number) = max(played) AS active
FROM scoring
JOIN (SELECT player_id, count(*) AS played FROM skater_game_log GROUP BY ALL) USING (player_id)
GROUP BY player_id, gap
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, min(game_number)) = 1
