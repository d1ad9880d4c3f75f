SELECT username, player_champ, count(*) AS games, avg(cs_per_min) AS mean_cs_per_min,
       30 * regr_slope(cs_per_min, micros / 86400e6) AS slope_per_30_days,
       min(datetime) AS first_played, max(datetime) AS last_played
FROM (
    SELECT *, epoch_us(datetime) - min(epoch_us(datetime)) OVER series AS micros
    FROM farmed_games
    WINDOW series AS (PARTITION BY username, player_champ)
)
GROUP BY username, player_champ
HAVING games >= 5 AND first_played < last_played
