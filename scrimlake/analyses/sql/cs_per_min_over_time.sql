SELECT match_id, username, datetime, player_champ, opposing_champ, lane_played, win, kills, deaths,
       cs / (nullif(game_duration, 0) / 60) AS cs_per_min, vision_score,
       row_number() OVER (
           PARTITION BY player_champ ORDER BY datetime NULLS LAST, match_id, username) AS point
FROM players JOIN matches USING (match_id) JOIN figures USING (match_id, player_champ)
