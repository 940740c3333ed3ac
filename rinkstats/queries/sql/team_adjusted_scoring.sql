-- Odd steps hold attacks and even steps defences.
WITH RECURSIVE results AS (SELECT *, avg(scored) OVER () AS m FROM team_games QUALIFY m > 0),
ratings(step, team_abbrev, games, rating) AS (
    SELECT 0, team_abbrev, count(*), 1::DOUBLE FROM results GROUP BY team_abbrev
    UNION ALL
    SELECT step + 1, r.team_abbrev, count(*),
           (sum(if(step % 2 = 0, scored, conceded)) + m) / (m * (1 + sum(rating)))
    FROM results r JOIN ratings other ON other.team_abbrev = r.opponent
    WHERE step < 20
    GROUP BY step, r.team_abbrev, m)
SELECT team_abbrev, games, max(rating) FILTER (step = 19) AS attack,
       max(rating) FILTER (step = 20) AS defence
FROM ratings
GROUP BY 1, 2
