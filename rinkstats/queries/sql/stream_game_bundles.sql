SELECT game_id, b.seq AS box_seq, p.seq AS play_seq, s.seq AS story_seq,
       greatest(b.arrived, p.arrived, s.arrived) AS ready_at
FROM (SELECT id AS game_id, max(ingest_seq) AS seq, min(fetched_at) AS arrived FROM boxscore_feed
      WHERE gameOutcome.lastPeriodType IS NOT NULL GROUP BY 1) b
JOIN (SELECT game_id, max(ingest_seq) AS seq, min(fetched_at) AS arrived FROM play_feed
      GROUP BY 1) p USING (game_id)
JOIN (SELECT game_id, max(ingest_seq) AS seq, min(fetched_at) AS arrived FROM story_feed
      GROUP BY 1) s USING (game_id)
