SELECT ingest_seq, is_current, goal_id, game_id, g.playerId AS player_id, period,
       g.timeInPeriod AS time_in_period, coalesce(lower(g.strength), '') AS goal_type,
       NULL::BIGINT AS goalie_id, g.highlightClipSharingUrl AS video_link
FROM goal_entries
QUALIFY row_number() OVER (PARTITION BY ingest_seq, goal_id
                           ORDER BY block_place DESC, goal_place DESC) = 1
