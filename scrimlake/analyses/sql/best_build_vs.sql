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
