SELECT 'matches' AS table_name, (SELECT count(*) FROM stored_matches) AS rows_before,
       count(*) AS rows_after, count(DISTINCT match_id) AS matches_after
FROM loaded_matches
UNION ALL
SELECT 'player_info', (SELECT count(*) FROM stored_player_info), count(*), count(DISTINCT match_id)
FROM loaded_players
UNION ALL
SELECT 'champs', (SELECT count(*) FROM stored_champs), count(*), count(DISTINCT match_id)
FROM loaded_matches WHERE fits
UNION ALL
SELECT 'items', (SELECT count(*) FROM stored_items), count(*), count(DISTINCT match_id)
FROM loaded_champions
UNION ALL
SELECT 'champ_stats', (SELECT count(*) FROM stored_champ_stats), count(*), count(DISTINCT match_id)
FROM loaded_champions
