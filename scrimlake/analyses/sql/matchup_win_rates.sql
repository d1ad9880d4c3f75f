SELECT lane_played, player_champ, opposing_champ, count(*) AS games, count(*) FILTER (win) AS wins,
       wins / games AS win_rate, sum(wins) OVER lane / sum(games) OVER lane AS lane_win_rate
FROM ranked_games
WHERE player_champ NOT IN ('', 'Unknown') AND opposing_champ NOT IN ('', 'Unknown')
GROUP BY lane_played, player_champ, opposing_champ
WINDOW lane AS (PARTITION BY lane_played, player_champ)
