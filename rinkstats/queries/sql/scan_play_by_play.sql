SELECT DISTINCT game_id, ingest_seq, fetched_at, coalesce(len(plays), 0)::INT AS entries
FROM play_feed
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM play_feed GROUP BY game_id)
