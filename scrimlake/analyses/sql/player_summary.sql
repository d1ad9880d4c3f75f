SELECT username, count(*) AS games, avg(win::INT) AS win_rate,
       sum(coalesce(kills, 0) + coalesce(assists, 0)) / greatest(sum(deaths), 1) AS kda,
       sum(coalesce(cs, 0)) / sum(game_duration / 60) AS cs_per_min,
       count(DISTINCT player_champ) AS champs_played,
       first(player_champ ORDER BY picks DESC, player_champ) AS main_champ,
       max(datetime) AS last_played
FROM (
    SELECT *, count(*) OVER (PARTITION BY username, player_champ) AS picks
    FROM folded_players JOIN matches USING (match_id) JOIN figures USING (match_id, player_champ)
    WHERE game_duration > 600
)
GROUP BY username
