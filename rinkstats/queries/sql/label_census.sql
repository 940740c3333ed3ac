WITH seen(field, label, matched) AS (
    SELECT 'goal_type', goal_type, goal_type IN ('powerplay', 'short handed') FROM extract_goals
    UNION ALL
    SELECT 'last_period_type', ending, ending IN ('REG', 'SHO') FROM current_boxscores
    UNION ALL
    SELECT 'play_type', play_type, play_type IN ('faceoff', 'hit', 'blocked-shot', 'penalty')
    FROM unnest_plays)
SELECT field, label, count(*) AS occurrences, matched FROM seen WHERE label IS NOT NULL GROUP BY ALL
