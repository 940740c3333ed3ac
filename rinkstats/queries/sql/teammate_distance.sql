WITH RECURSIVE rings(distance, ring, seen) AS (
    SELECT 0, [min(player_id)], [min(player_id)] FROM lineups
    UNION ALL
    SELECT distance + 1, next_ring, list_concat(seen, next_ring)
    FROM (SELECT *, (SELECT list(DISTINCT teammate) FROM teammates
                     WHERE player_id IN (SELECT unnest(ring) FROM rings)
                       AND teammate NOT IN (SELECT unnest(seen) FROM rings)) AS next_ring
          FROM rings)
    WHERE next_ring IS NOT NULL)
SELECT DISTINCT player_id, distance
FROM lineups LEFT JOIN (SELECT distance, unnest(ring) AS player_id FROM rings) USING (player_id)
