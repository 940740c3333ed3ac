WITH fetches AS (
    SELECT *,
           lag(ingest_seq) OVER (PARTITION BY team_abbrev, season ORDER BY ingest_seq) AS previous
    FROM (SELECT DISTINCT ingest_seq, team_abbrev, season FROM roster_feed)
    QUALIFY previous IS NOT NULL),
listed AS (
    SELECT DISTINCT ingest_seq AS roster, p.id AS player_id FROM roster_entries
    WHERE p.id IS NOT NULL),
sightings AS (
    SELECT f.*, player_id, 'joined' AS seen FROM fetches f JOIN listed ON roster = ingest_seq
    UNION ALL
    SELECT f.*, player_id, 'left' FROM fetches f JOIN listed ON roster = previous)
SELECT ingest_seq, player_id, team_abbrev, season, min(seen) AS move
FROM sightings
GROUP BY ALL
HAVING count(*) = 1
