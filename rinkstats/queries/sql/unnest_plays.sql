SELECT game_id, (place - 1)::INT AS play_index, p.eventId AS event_id,
       p.periodDescriptor.number AS period, p.timeInPeriod AS time_in_period,
       p.typeDescKey AS play_type, p.details.winningPlayerId AS winning_player_id,
       p.details.losingPlayerId AS losing_player_id, p.details.hittingPlayerId AS hitting_player_id,
       p.details.blockingPlayerId AS blocking_player_id,
       p.details.committedByPlayerId AS committed_by_player_id, p.details.duration AS duration
FROM (SELECT game_id, unnest(plays) AS p, generate_subscripts(plays, 1) AS place
      FROM (SELECT * FROM play_feed
            QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingest_seq DESC) = 1))
