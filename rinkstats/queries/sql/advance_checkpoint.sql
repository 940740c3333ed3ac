SELECT update_type,
       if(update_type = 'game_update', greatest(last_date, DATE '2026-03-31'), last_date)
       AS last_date
FROM last_update
