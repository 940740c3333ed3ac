WITH records AS (
    SELECT team_abbrev, division, count(*) AS games, count(*) FILTER (winner = team_abbrev) AS wins,
           count(*) FILTER (winner = opponent AND NOT ot) AS losses,
           count(*) FILTER (winner = opponent AND ot) AS ot_losses, 2 * wins + ot_losses AS points,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
    FROM team_games LEFT JOIN load_teams USING (team_abbrev)
    WHERE winner IS NOT NULL
    GROUP BY 1, 2)
SELECT *, if(division IS NULL, NULL, rank() OVER (PARTITION BY division ORDER BY points DESC))::INT
          AS division_rank
FROM records
