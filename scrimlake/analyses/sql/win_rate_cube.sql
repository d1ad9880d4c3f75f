SELECT grouping(game_mode, team_id, lane_played, player_champ)::INT AS rolled_up,
       game_mode, team_id, lane_played, player_champ, count(*) AS games,
       count(DISTINCT match_id) AS match_count, avg(win::INT) AS win_rate
FROM players JOIN matches USING (match_id)
WHERE win IS NOT NULL
GROUP BY CUBE (game_mode, team_id, lane_played, player_champ)
HAVING games > 0
