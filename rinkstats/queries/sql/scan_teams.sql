SELECT DISTINCT abbr, ingest_seq, fetched_at, 0 AS entries FROM team_feed
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM team_feed WHERE abbr IS NOT NULL GROUP BY abbr)
