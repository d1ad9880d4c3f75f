WITH all_matches AS (
    SELECT match_id, game_mode, false AS is_new FROM stored_matches
    UNION ALL
    SELECT match_id, game_mode, true FROM new_matches
),
all_players AS (
    SELECT match_id, player_champ, win FROM stored_player_info
    UNION ALL
    SELECT match_id, champ_name, win
    FROM loaded_players
    SEMI JOIN new_matches USING (match_id)
    ANTI JOIN stored_player_info USING (match_id, username)
)
SELECT player_champ, 100 * count(*) FILTER (win) / nullif(count(win), 0) AS win_rate_pct,
       count(win) AS games_played, count(win) FILTER (is_new) AS new_games
FROM all_players JOIN all_matches USING (match_id)
WHERE game_mode = 'Ranked'
GROUP BY player_champ
