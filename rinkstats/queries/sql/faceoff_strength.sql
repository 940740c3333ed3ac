WITH RECURSIVE duels(player_id, opponent, won, n) AS (
    SELECT player_a, player_b, a_wins, a_wins + b_wins FROM faceoff_matchups
    UNION ALL
    SELECT player_b, player_a, b_wins, a_wins + b_wins FROM faceoff_matchups),
strengths(step, player_id, faceoffs, wins, strength) AS (
    SELECT 0, player_id, sum(n)::BIGINT, sum(won)::BIGINT, 1::DOUBLE FROM duels GROUP BY player_id
    UNION ALL
    SELECT s.step + 1, s.player_id, s.faceoffs, s.wins,
           (s.wins + 1) / (2 / (s.strength + 1) + sum(n / (s.strength + t.strength)))
    FROM strengths s
    JOIN duels d ON d.player_id = s.player_id
    JOIN strengths t ON t.player_id = d.opponent
    WHERE s.step < 20
    GROUP BY s.step, s.player_id, s.faceoffs, s.wins, s.strength)
SELECT player_id, faceoffs, wins, strength FROM strengths WHERE step = 20
