WITH RECURSIVE links AS (
    SELECT scorer_id, assister_id, goals / sum(goals) OVER (PARTITION BY scorer_id) AS share
    FROM scoring_pairs),
nodes AS (
    SELECT player_id, count(*) OVER () AS n, player_id IN (SELECT scorer_id FROM links) AS passes
    FROM (SELECT scorer_id AS player_id FROM links UNION SELECT assister_id FROM links)),
scores(step, player_id, score) AS (
    SELECT 0, player_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, player_id,
           0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(passes, 0, score)) OVER () / n)
    FROM scores JOIN nodes USING (player_id)
    LEFT JOIN (SELECT assister_id AS player_id, sum(score * share) AS inflow
               FROM links JOIN scores s ON s.player_id = scorer_id GROUP BY 1) USING (player_id)
    WHERE step < 20)
SELECT player_id, score FROM scores WHERE step = 20
