SELECT player_id, first_name, last_name, team_name, count(game_id) AS games_dressed,
       count(*) FILTER (started) AS starts, sum(l.saves)::BIGINT AS saves,
       sum(l.goals_allowed)::BIGINT AS goals_allowed, sum(l.shots_against)::BIGINT AS shots_against,
       sum(l.saves) / nullif(sum(l.shots_against), 0) AS save_pct
FROM profile_players
LEFT JOIN load_teams t ON t.team_abbrev = current_team_abbrev
LEFT JOIN goalie_lines l USING (player_id)
WHERE position_code = 'G'
GROUP BY ALL
