SELECT DISTINCT league_id, sched_date, ingest_seq, fetched_at,
       coalesce(len(games), 0)::INT AS entries
FROM schedule_feed
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM schedule_feed GROUP BY league_id, sched_date)
