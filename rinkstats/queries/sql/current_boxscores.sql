SELECT id AS game_id, ingest_seq,
       CASE WHEN regexp_full_match(gameDate, '\d{4}-\d\d-\d\d') AND gameDate >= '0001'
            THEN try_cast(gameDate AS DATE) END AS game_date,
       homeTeam.abbrev AS home_team_abbrev, awayTeam.abbrev AS away_team_abbrev,
       gameOutcome.lastPeriodType AS ending,
       playerByGameStats.homeTeam AS home, playerByGameStats.awayTeam AS away
FROM boxscore_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) = 1
