WITH RECURSIVE reached(player_id, origin) AS (
    -- The least player of a group has no lesser teammate.
    SELECT player_id, player_id FROM lineups
    WHERE player_id NOT IN (SELECT player_id FROM teammates WHERE teammate < player_id)
    UNION
    SELECT teammate, origin FROM reached JOIN teammates USING (player_id))
SELECT player_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY player_id
