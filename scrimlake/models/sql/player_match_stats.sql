SELECT p.match_id, datetime, username, player_champ, opposing_champ, lane_played, win, game_mode,
       game_duration, gold_earned, kills, deaths, assists,
       cs / (game_duration / 60) AS cs_per_min, vision_score
FROM stored_player_info p
JOIN stored_matches m ON m.match_id = p.match_id
JOIN stored_items i ON i.match_id = p.match_id AND i.champ_name = player_champ
JOIN stored_champ_stats s ON s.match_id = p.match_id AND s.champ_name = player_champ
WHERE game_duration > 600
