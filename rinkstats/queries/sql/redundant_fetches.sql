WITH documents(feed, request, ingest_seq, fetched_at, content) AS (
    SELECT 'team_feed', to_json([abbr]), ingest_seq, fetched_at, to_json(d) FROM team_feed d
    UNION SELECT 'roster_feed', to_json([team_abbrev, season]), ingest_seq, fetched_at, to_json(d)
          FROM roster_feed d
    UNION SELECT 'profile_feed', to_json(player_id), ingest_seq, fetched_at, to_json(d)
          FROM profile_feed d
    UNION SELECT 'boxscore_feed', to_json(id), ingest_seq, fetched_at, to_json(d)
          FROM boxscore_feed d
    UNION SELECT 'play_feed', to_json(game_id), ingest_seq, fetched_at, to_json(d) FROM play_feed d
    UNION SELECT 'story_feed', to_json(game_id), ingest_seq, fetched_at, to_json(d)
          FROM story_feed d
    UNION SELECT 'schedule_feed', json_array(league_id, sched_date), ingest_seq, fetched_at,
                 to_json(d)
          FROM schedule_feed d),
compared AS (
    SELECT *, lag(body) OVER (PARTITION BY feed, request ORDER BY ingest_seq) AS previous
    FROM (SELECT *, regexp_replace(content, '"ingest_seq":[^,]*,"fetched_at":"[^"]*"', '') AS body
          FROM documents))
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS fetches,
       count(*) FILTER (previous IS NULL) AS first_fetches,
       count(*) FILTER (previous = body) AS unchanged
FROM compared
GROUP BY 1, 2
