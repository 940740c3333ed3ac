-- Every period of every distinct story.
SELECT game_id, ingest_seq, is_current,
       unnest(summary.scoring) AS b, generate_subscripts(summary.scoring, 1) AS block_place
FROM (SELECT DISTINCT ON (ingest_seq) *,
             ingest_seq = max(ingest_seq) OVER (PARTITION BY game_id) AS is_current
      FROM story_feed)
