SELECT DISTINCT player_id, ingest_seq, fetched_at, 0 AS entries FROM profile_feed
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM profile_feed GROUP BY player_id)
