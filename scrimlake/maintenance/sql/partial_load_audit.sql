WITH ids AS (
    SELECT match_id FROM stored_matches
    UNION SELECT match_id FROM stored_player_info
    UNION SELECT match_id FROM stored_champs
    UNION SELECT match_id FROM stored_items
    UNION SELECT match_id FROM stored_champ_stats
),
expected AS (
    SELECT match_id, champ_name
    FROM (UNPIVOT stored_champs ON COLUMNS(* EXCLUDE (match_id)) INTO NAME slot VALUE champ_name)
    WHERE champ_name <> ''
    UNION
    SELECT match_id, player_champ FROM stored_player_info WHERE player_champ <> ''
),
audit AS (
    SELECT match_id,
           match_id IN (SELECT match_id FROM stored_matches) AS has_match,
           match_id IN (SELECT match_id FROM stored_player_info) AS has_player,
           match_id IN (SELECT match_id FROM stored_champs) AS has_roster,
           (SELECT count(*) FROM expected e ANTI JOIN stored_items USING (match_id, champ_name)
            WHERE e.match_id = ids.match_id) AS missing_items,
           (SELECT count(*)
            FROM expected e ANTI JOIN stored_champ_stats USING (match_id, champ_name)
            WHERE e.match_id = ids.match_id) AS missing_stats
    FROM ids
)
SELECT *
FROM audit
WHERE NOT has_match OR NOT has_player OR NOT has_roster OR missing_items > 0 OR missing_stats > 0
