SELECT DISTINCT sched_date, unnest(games).id AS game_id
FROM (SELECT * FROM schedule_feed
      QUALIFY row_number() OVER (PARTITION BY league_id, sched_date ORDER BY ingest_seq DESC) = 1)
