SELECT DISTINCT ON (ingest_seq) * FROM profile_feed
WHERE firstName.default IS NOT NULL AND lastName.default IS NOT NULL
