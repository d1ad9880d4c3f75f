WITH versus AS (
    SELECT player_champ, opposing_champ, slot,
           (row_number() OVER (
               PARTITION BY player_champ, opposing_champ, slot ORDER BY win_rate DESC, item))::INT
               AS place,
           item, games, win_rate
    FROM (
        SELECT player_champ, opposing_champ, slot, item, count(*) AS games,
               count(*) FILTER (win) / count(*) AS win_rate
        FROM stored_player_info JOIN slot_items USING (match_id, player_champ)
        WHERE win IS NOT NULL AND opposing_champ IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY place <= 3
), series AS (
    SELECT player_champ, opposing_champ, match_id, username, datetime,
           cs / (nullif(game_duration, 0) / 60) AS value
    FROM players JOIN matches USING (match_id) JOIN figures USING (match_id, player_champ)
)
SELECT report, position, player_champ, opposing_champ, slot, item, match_id, username, datetime,
       value
FROM (
    SELECT 'best_build' AS report, row_number() OVER (ORDER BY player_champ, slot) AS position,
           player_champ, slot, item, win_rate AS value
    FROM slot_rates WHERE place = 1
    UNION ALL BY NAME
    SELECT 'best_build_vs' AS report,
           row_number() OVER (ORDER BY player_champ, opposing_champ, slot, place) AS position,
           player_champ, opposing_champ, slot, item, win_rate AS value
    FROM versus
    UNION ALL BY NAME
    SELECT 'cs_per_min_over_time' AS report,
           row_number() OVER (ORDER BY player_champ, datetime NULLS LAST, match_id, username)
               AS position, *
    FROM series
)
