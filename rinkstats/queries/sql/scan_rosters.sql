SELECT DISTINCT team_abbrev, season, ingest_seq, fetched_at,
       len(list_concat([], forwards, defensemen, goalies))::INT AS entries
FROM roster_feed
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM roster_feed GROUP BY team_abbrev, season)
