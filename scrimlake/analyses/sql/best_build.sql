SELECT player_champ, slot, 'ITEM' || slot AS slot_label, item, games, win_rate,
       printf('%.2f%%', round((100 * win_rate)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE)
           AS win_rate_text
FROM slot_rates
WHERE place = 1
