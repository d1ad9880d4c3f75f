SELECT table_name, match_id, count(*) AS rows_added
FROM (
    SELECT 'matches' AS table_name, match_id
    FROM loaded_matches ANTI JOIN stored_matches USING (match_id)
    UNION ALL
    SELECT 'player_info', match_id
    FROM loaded_players ANTI JOIN folded_players USING (match_id, username)
    UNION ALL
    SELECT 'champs', match_id
    FROM loaded_matches ANTI JOIN stored_champs USING (match_id) WHERE fits
    UNION ALL
    SELECT 'items', match_id
    FROM loaded_champions ANTI JOIN stored_items USING (match_id, champ_name)
    UNION ALL
    SELECT 'champ_stats', match_id
    FROM loaded_champions ANTI JOIN stored_champ_stats USING (match_id, champ_name)
)
GROUP BY ALL
