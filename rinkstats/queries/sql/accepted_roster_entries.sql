SELECT * FROM roster_entries
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM roster_feed
                     WHERE season = '20252026' GROUP BY team_abbrev)
  AND team_abbrev IN (SELECT abbr FROM team_feed)
  AND p.id IS NOT NULL AND p.positionCode IS NOT NULL
  AND p.firstName.default IS NOT NULL AND p.lastName.default IS NOT NULL
