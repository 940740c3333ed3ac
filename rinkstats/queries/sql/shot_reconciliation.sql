WITH compared AS (
    SELECT t.*, sum(g.shots_against)::BIGINT AS shots_against,
           sum(g.goals_allowed)::BIGINT AS goals_allowed
    FROM (SELECT game_id, team_abbrev, sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals
          FROM skater_games WHERE team_abbrev IS NOT NULL GROUP BY ALL) t
    LEFT JOIN goalie_lines g ON g.game_id = t.game_id AND g.team_abbrev <> t.team_abbrev
    GROUP BY ALL)
SELECT *, coalesce(shots = shots_against AND goals = goals_allowed, false) AS agrees FROM compared
