WITH loaded AS (
    SELECT game_id, max(ingest_seq) AS ingest_seq
    FROM story_feed JOIN project_games USING (game_id)
    WHERE fetched_at::DATE <= game_date + 1
    GROUP BY ALL),
credited AS (
    SELECT *, (SELECT string_agg(a.player_id || a.assist_type ORDER BY a.player_id)
               FROM assists_by_story a
               WHERE a.ingest_seq = g.ingest_seq AND a.goal_id = g.goal_id) AS assists
    FROM goals_by_story g)
SELECT goal_id, game_id,
       CASE WHEN o.player_id IS NULL THEN 'added' WHEN n.player_id IS NULL THEN 'withdrawn'
            WHEN o.player_id <> n.player_id THEN 'scorer' ELSE 'assists' END AS change_type,
       o.player_id AS old_player_id, n.player_id AS new_player_id
FROM (SELECT * FROM credited SEMI JOIN loaded USING (ingest_seq)) o
FULL JOIN (SELECT * FROM credited SEMI JOIN loaded USING (game_id) WHERE is_current) n
     USING (goal_id, game_id)
WHERE o.player_id IS DISTINCT FROM n.player_id OR o.assists IS DISTINCT FROM n.assists
