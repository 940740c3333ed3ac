SELECT *, game_id || '_' || g.eventId AS goal_id FROM story_entries
WHERE g.eventId IS NOT NULL AND g.playerId IS NOT NULL AND period IS NOT NULL
