WITH all_rows AS (
    SELECT 'matches' AS table_name, to_json(t) AS content
    FROM (SELECT match_id, patch_id, game_mode, region FROM stored_matches) t
    UNION ALL
    SELECT 'player_info', to_json(t) FROM (SELECT * EXCLUDE (win) FROM stored_player_info) t
    UNION ALL
    SELECT 'champs', to_json(t) FROM stored_champs t
    UNION ALL
    SELECT 'items', to_json(t) FROM (SELECT * NOT LIKE 'purchase%' FROM stored_items) t
    UNION ALL
    SELECT 'champ_stats', to_json(t) FROM (SELECT match_id, champ_name FROM stored_champ_stats) t
)
SELECT table_name, column_name, declared_length,
       max(length(content ->> column_name))::INT AS longest,
       count(*) FILTER (length(content ->> column_name) > declared_length) AS rows_too_long
FROM (
    SELECT *, CASE WHEN column_name = 'region' THEN 5
                   WHEN column_name = 'team_id' THEN 15
                   WHEN column_name LIKE 'item_' THEN 40
                   ELSE 20
              END AS declared_length
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM all_rows)
)
GROUP BY ALL
