SELECT * EXCLUDE (ingest_seq, is_current) FROM goals_by_story WHERE is_current
