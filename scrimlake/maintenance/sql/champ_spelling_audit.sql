SELECT player_champ AS champ_name, count(*) AS match_count, min(datetime) AS first_played,
       max(datetime) AS last_played,
       first_value(player_champ) OVER (
           PARTITION BY lower(trim(player_champ, ' '))
           ORDER BY last_played DESC NULLS LAST, player_champ DESC) AS current_spelling
FROM figures LEFT JOIN matches USING (match_id)
GROUP BY player_champ
QUALIFY count(*) OVER (PARTITION BY lower(trim(player_champ, ' '))) > 1
