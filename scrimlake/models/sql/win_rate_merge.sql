SELECT patch_id, player_champ, count(*) AS games, count(*) FILTER (win) AS wins,
       100 * wins / games AS win_rate_pct, max(datetime) AS last_played
FROM ranked_games
GROUP BY patch_id, player_champ
