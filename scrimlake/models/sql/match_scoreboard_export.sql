WITH slots AS (
    UNPIVOT stored_champs ON COLUMNS(* EXCLUDE (match_id)) INTO NAME slot VALUE champ_name
)
SELECT DISTINCT match_id, patch_id, datetime, game_mode, split_part(slot, '_', 1) AS side,
       right(slot, 1)::INT AS seat, champ_name, primary_rune, secondary_rune,
       item1, item2, item3, item4, item5, item6,
       gold_earned, kills, deaths, assists, cs, vision_score
FROM slots
JOIN stored_matches USING (match_id)
LEFT JOIN stored_items USING (match_id, champ_name)
LEFT JOIN stored_champ_stats USING (match_id, champ_name)
WHERE champ_name <> ''
