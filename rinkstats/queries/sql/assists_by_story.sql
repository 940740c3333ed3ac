SELECT ingest_seq, is_current, player_id, goal_id,
       if(place = 1, 'primary', 'secondary') AS assist_type
FROM assist_entries
QUALIFY row_number() OVER (PARTITION BY ingest_seq, goal_id, player_id
                           ORDER BY block_place DESC, goal_place DESC, place DESC) = 1
