SELECT player_id, count(*) AS assists FROM extract_assists GROUP BY ALL
