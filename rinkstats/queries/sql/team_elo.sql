WITH RECURSIVE results AS (
    SELECT team_abbrev, opponent, (winner = team_abbrev)::INT AS actual,
           dense_rank() OVER (ORDER BY date_trunc('week', game_date)) AS week
    FROM team_games WHERE winner IS NOT NULL),
ratings(week, team_abbrev, games, rating) AS (
    SELECT 0::BIGINT, team_abbrev, count(*), 1500::DOUBLE FROM results GROUP BY team_abbrev
    UNION ALL
    SELECT own.week + 1, own.team_abbrev, own.games, own.rating
           + coalesce(32 * avg(actual - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
    FROM ratings own
    LEFT JOIN results r ON r.team_abbrev = own.team_abbrev AND r.week = own.week + 1
    LEFT JOIN ratings other ON other.team_abbrev = r.opponent
    WHERE own.week < (SELECT max(week) FROM results)
    GROUP BY own.week, own.team_abbrev, own.games, own.rating)
SELECT team_abbrev, games, rating FROM ratings WHERE week = (SELECT max(week) FROM results)
