SELECT abbr AS team_abbrev, name AS team_name, t.conference.name AS conference,
       t.division.name AS division, logo AS logo_url
FROM team_feed t
WHERE abbr IS NOT NULL AND name IS NOT NULL AND t.conference.name IS NOT NULL
  AND t.division.name IS NOT NULL AND logo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY abbr ORDER BY ingest_seq DESC) = 1
