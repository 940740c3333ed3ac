WITH due AS (
    SELECT game_id FROM scheduled_games
    WHERE game_id IS NOT NULL AND sched_date < DATE '2026-04-01'
    UNION
    SELECT game_id FROM game_manifest LEFT JOIN current_boxscores USING (game_id)
    WHERE season = '20252026' AND (game_date IS NULL OR game_date < DATE '2026-03-31')),
played AS (
    SELECT game_id, box_seq, play_seq, story_seq, game_date
    FROM due LEFT JOIN game_bundles USING (game_id) LEFT JOIN current_boxscores USING (game_id))
SELECT 'boxscore_feed' AS feed, game_id AS request_key,
       if(box_seq IS NULL, 'missing', 'unusable') AS reason
FROM played
WHERE game_date IS NULL
   OR box_seq IN (SELECT ingest_seq FROM check_required_fields WHERE feed = 'boxscore_feed')
UNION ALL
SELECT 'play_feed', game_id, 'missing' FROM played WHERE play_seq IS NULL
UNION ALL
SELECT 'story_feed', game_id, if(story_seq IS NULL, 'missing', 'unusable')
FROM played
WHERE story_seq IS NULL
   OR story_seq IN (SELECT ingest_seq FROM check_required_fields WHERE feed = 'story_feed')
UNION ALL
SELECT 'profile_feed', player_id,
       if(player_id IN (SELECT player_id FROM profile_feed), 'unusable', 'missing')
FROM new_players
WHERE NOT has_profile
