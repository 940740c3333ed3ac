SELECT DISTINCT game_id, ingest_seq, fetched_at,
       (SELECT count(*) FROM story_entries e WHERE e.ingest_seq = s.ingest_seq)::INT AS entries
FROM story_feed s
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM story_feed GROUP BY game_id)
