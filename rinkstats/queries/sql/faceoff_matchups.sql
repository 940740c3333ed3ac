SELECT least(w.player_id, l.player_id) AS player_a, greatest(w.player_id, l.player_id) AS player_b,
       count(*) FILTER (w.player_id < l.player_id) AS a_wins,
       count(*) FILTER (w.player_id > l.player_id) AS b_wins, count(DISTINCT p.game_id) AS games
FROM unnest_plays p
JOIN skater_lines w ON w.game_id = p.game_id AND w.player_id = winning_player_id
JOIN skater_lines l ON l.game_id = p.game_id AND l.player_id = losing_player_id
WHERE play_type = 'faceoff' AND winning_player_id <> losing_player_id
GROUP BY 1, 2
