SELECT fetched_at::DATE AS fetch_date, count(*) AS deliveries,
       count(DISTINCT ingest_seq) AS documents, count(DISTINCT id) AS games,
       max(of_game) AS max_per_game
FROM (SELECT *, count(DISTINCT ingest_seq) OVER (PARTITION BY fetched_at::DATE, id) AS of_game
      FROM boxscore_feed)
GROUP BY 1
