SELECT * EXCLUDE (ingest_seq, is_current) FROM assists_by_story WHERE is_current
