SELECT match_id, username, player_champ, opposing_champ, win,
       item1, item2, item3, item4, item5, item6
FROM stored_player_info JOIN builds USING (match_id, player_champ)
