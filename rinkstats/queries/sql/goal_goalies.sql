SELECT goal_id, g.team_abbrev AS scoring_team, count(l.player_id)::INT AS candidates,
       if(count(l.player_id) = 1, min(l.player_id), NULL) AS goalie_id
FROM team_goals g
LEFT JOIN goalie_lines l
  ON l.game_id = g.game_id AND l.team_abbrev <> g.team_abbrev AND l.goals_allowed > 0
GROUP BY 1, 2
