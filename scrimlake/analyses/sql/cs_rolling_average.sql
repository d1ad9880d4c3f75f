SELECT *,
       avg(cs_per_min) OVER (
           PARTITION BY username, player_champ ORDER BY datetime, match_id ROWS 9 PRECEDING
       ) AS avg_10_games,
       avg(cs_per_min) OVER (
           PARTITION BY username, player_champ ORDER BY datetime RANGE INTERVAL 720 HOURS PRECEDING
       ) AS avg_30_days
FROM farmed_games
