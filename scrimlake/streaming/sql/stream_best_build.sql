SELECT player_champ, slot, item, games, win_rate FROM slot_rates WHERE place = 1
