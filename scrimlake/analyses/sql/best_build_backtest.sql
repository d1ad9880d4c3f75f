WITH played AS (
    SELECT date_trunc('month', datetime)::DATE AS month, player_champ, slot, item, win
    FROM stored_player_info
    JOIN slot_items USING (match_id, player_champ)
    JOIN matches USING (match_id)
    WHERE win IS NOT NULL AND datetime IS NOT NULL
), advice AS (
    SELECT months.month, player_champ, slot, item, count(*) AS past_games,
           count(*) FILTER (win) / count(*) AS past_win_rate
    FROM played JOIN (SELECT DISTINCT month FROM played) AS months ON played.month < months.month
    GROUP BY months.month, player_champ, slot, item
    QUALIFY row_number() OVER (
        PARTITION BY months.month, player_champ, slot ORDER BY past_win_rate DESC, item) = 1
)
SELECT advice.*,
       count(*) FILTER (played.item = advice.item) AS games_with,
       count(*) FILTER (played.item <> advice.item) AS games_without,
       avg(win::INT) FILTER (played.item = advice.item) AS win_rate_with,
       avg(win::INT) FILTER (played.item <> advice.item) AS win_rate_without
FROM advice JOIN played USING (month, player_champ, slot)
GROUP BY ALL
