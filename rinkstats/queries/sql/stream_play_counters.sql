SELECT game_id, player_id,
       count(*) FILTER (stat = 'faceoff_wins')::INT AS faceoff_wins,
       count(*) FILTER (stat = 'faceoff_losses')::INT AS faceoff_losses,
       count(*) FILTER (stat = 'hits')::INT AS hits,
       count(*) FILTER (stat = 'blocks')::INT AS blocks,
       coalesce(sum(amount) FILTER (stat = 'penalty_minutes'), 0)::INT AS penalty_minutes
FROM awarded_credits
WHERE player_id IS NOT NULL
GROUP BY ALL
