SELECT table_name, match_id, sub_key, count(*) AS copies, count(DISTINCT content) AS variants,
       1::BIGINT AS rows_after
FROM (
    SELECT 'stored_matches', match_id, '', to_json(t) FROM stored_matches t
    UNION ALL
    SELECT 'stored_player_info', match_id, username, to_json(t) FROM stored_player_info t
    UNION ALL
    SELECT 'stored_champs', match_id, '', to_json(t) FROM stored_champs t
    UNION ALL
    SELECT 'stored_items', match_id, champ_name, to_json(t) FROM stored_items t
    UNION ALL
    SELECT 'stored_champ_stats', match_id, champ_name, to_json(t) FROM stored_champ_stats t
) AS all_rows (table_name, match_id, sub_key, content)
GROUP BY table_name, match_id, sub_key
HAVING copies > 1
