SELECT game_id, play_index, 'faceoff_wins' AS stat, winning_player_id AS player_id, 1 AS amount
FROM unnest_plays WHERE play_type = 'faceoff'
UNION ALL
SELECT game_id, play_index, 'faceoff_losses', losing_player_id, 1
FROM unnest_plays WHERE play_type = 'faceoff'
UNION ALL
SELECT game_id, play_index, 'hits', hitting_player_id, 1
FROM unnest_plays WHERE play_type = 'hit'
UNION ALL
SELECT game_id, play_index, 'blocks', blocking_player_id, 1
FROM unnest_plays WHERE play_type = 'blocked-shot'
UNION ALL
SELECT game_id, play_index, 'penalty_minutes', committed_by_player_id, coalesce(duration, 0)
FROM unnest_plays WHERE play_type = 'penalty'
