-- Every delivered row of the seven feeds, with its request and its number of list entries.
SELECT 'team_feed' AS feed, ingest_seq, fetched_at, abbr AS request, 0 AS entries FROM team_feed
UNION ALL
SELECT 'roster_feed', ingest_seq, fetched_at, to_json([team_abbrev, season])::VARCHAR,
       len(list_concat(forwards, defensemen, goalies))
FROM roster_feed
UNION ALL
SELECT 'profile_feed', ingest_seq, fetched_at, player_id::VARCHAR, 0 FROM profile_feed
UNION ALL
SELECT 'boxscore_feed', ingest_seq, fetched_at, id::VARCHAR,
       list_sum([list_sum([len(s.forwards), len(s.defense), len(s.goalies)])
                 FOR s IN [playerByGameStats.awayTeam, playerByGameStats.homeTeam]])
FROM boxscore_feed
UNION ALL
SELECT 'play_feed', ingest_seq, fetched_at, game_id::VARCHAR, len(plays) FROM play_feed
UNION ALL
SELECT 'story_feed', ingest_seq, fetched_at, game_id::VARCHAR,
       list_sum([len(b.goals) FOR b IN summary.scoring])
FROM story_feed
UNION ALL
SELECT 'schedule_feed', ingest_seq, fetched_at, league_id || ' ' || sched_date, len(games)
FROM schedule_feed
