SELECT player_champ, least(floor(game_duration / 300) * 5, 40)::INT AS from_minute,
       count(*) AS games, avg(win::INT) AS win_rate,
       games / sum(games) OVER (PARTITION BY player_champ) AS game_share
FROM ranked_games
WHERE game_duration > 600 AND player_champ <> ''
GROUP BY player_champ, from_minute
