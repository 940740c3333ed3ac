WITH listed AS (
    SELECT game_id, unnest(plays) AS p, generate_subscripts(plays, 1) AS place
    FROM (SELECT * FROM play_feed
          QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingest_seq DESC) = 1)),
attempts AS (
    SELECT a.game_id, place, side.team_abbrev, side.team_abbrev = s.team_abbrev AS own,
           p.typeDescKey = 'goal' AS scored
    FROM listed a
    JOIN skater_lines s ON s.game_id = a.game_id AND s.player_id = p.details.shootingPlayerId
    JOIN complete_sides side ON side.game_id = a.game_id
    WHERE p.typeDescKey IN ('goal', 'shot-on-goal', 'missed-shot', 'blocked-shot')),
margins AS (
    SELECT *, (SELECT count(*) FILTER (e.own) - count(*) FILTER (NOT e.own) FROM attempts e
               WHERE e.game_id = a.game_id AND e.team_abbrev = a.team_abbrev
                 AND e.scored AND e.place < a.place) AS margin
    FROM attempts a)
SELECT team_abbrev, ['trailing', 'tied', 'leading'][sign(margin) + 2] AS score_state,
       count(*) FILTER (own) AS attempts_for, count(*) FILTER (NOT own) AS attempts_against,
       count(*) FILTER (scored AND own) AS goals_for,
       count(*) FILTER (scored AND NOT own) AS goals_against,
       attempts_for / count(*) AS attempt_share
FROM margins
GROUP BY team_abbrev, score_state
