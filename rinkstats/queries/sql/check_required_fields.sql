WITH checks(feed, ingest_seq, missing) AS (
    SELECT DISTINCT 'team_feed', ingest_seq,
           [abbr IS NULL, name IS NULL, conference.name IS NULL, division.name IS NULL,
            logo IS NULL]
    FROM team_feed
    UNION ALL
    SELECT 'roster_feed', ingest_seq,
           [p.id IS NULL, p.positionCode IS NULL, p.firstName.default IS NULL,
            p.lastName.default IS NULL]
    FROM roster_entries
    UNION ALL
    SELECT DISTINCT 'profile_feed', ingest_seq,
           [firstName.default IS NULL, lastName.default IS NULL]
    FROM profile_feed
    UNION ALL
    SELECT DISTINCT 'boxscore_feed', ingest_seq, list_concat(
           [gameDate IS NULL, homeTeam.abbrev IS NULL, awayTeam.abbrev IS NULL,
            gameOutcome.lastPeriodType IS NULL, playerByGameStats.homeTeam IS NULL,
            playerByGameStats.awayTeam IS NULL],
           [e.playerId IS NULL FOR e IN playerByGameStats.homeTeam.forwards],
           [e.playerId IS NULL FOR e IN playerByGameStats.homeTeam.defense],
           [e.playerId IS NULL FOR e IN playerByGameStats.homeTeam.goalies],
           [e.playerId IS NULL FOR e IN playerByGameStats.awayTeam.forwards],
           [e.playerId IS NULL FOR e IN playerByGameStats.awayTeam.defense],
           [e.playerId IS NULL FOR e IN playerByGameStats.awayTeam.goalies])
    FROM boxscore_feed
    UNION ALL
    SELECT 'story_feed', ingest_seq, [b.periodDescriptor.number IS NULL] FROM story_blocks
    UNION ALL
    SELECT 'story_feed', ingest_seq, list_concat(
           [g.eventId IS NULL, g.playerId IS NULL], [e.playerId IS NULL FOR e IN g.assists])
    FROM story_entries
    UNION ALL
    SELECT DISTINCT 'schedule_feed', ingest_seq,
           list_concat([games IS NULL], [e.id IS NULL FOR e IN games])
    FROM schedule_feed)
SELECT feed, ingest_seq, count(*) AS missing_values
FROM (SELECT feed, ingest_seq, unnest(missing) AS is_missing FROM checks)
WHERE is_missing
GROUP BY ALL
