WITH faulty AS (SELECT feed, ingest_seq FROM check_required_fields)
SELECT game_id, box_seq, play_seq, story_seq,
       CASE WHEN box_seq IS NULL OR play_seq IS NULL OR story_seq IS NULL THEN 'missing'
            WHEN game_date IS NULL
              OR box_seq IN (SELECT ingest_seq FROM faulty WHERE feed = 'boxscore_feed')
              OR story_seq IN (SELECT ingest_seq FROM faulty WHERE feed = 'story_feed')
            THEN 'invalid'
            ELSE 'complete' END AS status
FROM (SELECT game_id, ingest_seq AS box_seq, game_date FROM current_boxscores)
FULL JOIN (SELECT game_id, max(ingest_seq) AS play_seq FROM play_feed GROUP BY 1) USING (game_id)
FULL JOIN (SELECT game_id, max(ingest_seq) AS story_seq FROM story_feed GROUP BY 1) USING (game_id)
