SELECT player_champ, 100 * count(*) FILTER (win) / nullif(count(win), 0) AS win_rate_pct,
       count(win) AS games_played
FROM stored_player_info JOIN stored_matches USING (match_id)
WHERE game_mode = 'Ranked'
GROUP BY player_champ
