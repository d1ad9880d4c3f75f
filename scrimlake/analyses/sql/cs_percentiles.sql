WITH performances AS (
    SELECT match_id, player_champ, game_mode, cs / (game_duration / 60) AS cs_per_min,
           count(*) OVER (PARTITION BY player_champ, game_mode) AS peers,
           100 * cume_dist() OVER (PARTITION BY player_champ, game_mode ORDER BY cs / game_duration)
               AS percentile
    FROM figures JOIN matches USING (match_id)
    WHERE cs IS NOT NULL AND game_duration > 600
)
SELECT match_id, username, player_champ, game_mode, cs_per_min, peers, percentile
FROM players JOIN performances USING (match_id, player_champ)
