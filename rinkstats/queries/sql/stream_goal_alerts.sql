SELECT DISTINCT goal_id, g.playerId AS player_id, game_id, g.eventId AS event_id FROM goal_entries
