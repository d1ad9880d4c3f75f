SELECT player_champ, primary_rune, secondary_rune, count(*) AS games, avg(win::INT) AS win_rate,
       games / sum(games) OVER (PARTITION BY player_champ) AS pick_share
FROM players
JOIN (SELECT DISTINCT match_id, player_champ, primary_rune, secondary_rune FROM builds)
USING (match_id, player_champ)
WHERE win IS NOT NULL AND primary_rune IS NOT NULL AND secondary_rune IS NOT NULL
GROUP BY player_champ, primary_rune, secondary_rune
