SELECT * EXCLUDE (region, purchase_time1, purchase_time2, purchase_time3, purchase_time4,
                  purchase_time5, purchase_time6, purchase_time7, purchase_time8)
FROM matches
JOIN (SELECT DISTINCT * FROM stored_champs) USING (match_id)
JOIN (SELECT DISTINCT * RENAME (champ_name AS item_champ) FROM stored_items) USING (match_id)
JOIN (SELECT DISTINCT * RENAME (champ_name AS stat_champ) FROM stored_champ_stats) USING (match_id)
