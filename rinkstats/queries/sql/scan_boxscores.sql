SELECT DISTINCT id, ingest_seq, fetched_at,
       ((SELECT count(*) FROM skater_entries WHERE game_id = id)
        + (SELECT count(*) FROM goalie_entries WHERE game_id = id))::INT AS entries
FROM boxscore_feed SEMI JOIN current_boxscores USING (ingest_seq)
