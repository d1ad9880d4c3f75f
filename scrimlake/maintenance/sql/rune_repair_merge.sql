WITH own AS (
    SELECT *
    FROM seat_runes
    QUALIFY row_number() OVER (PARTITION BY match_id, champ_name ORDER BY seat) = 1
),
repaired AS (
    SELECT match_id, champ_name, i.primary_rune AS old_primary, i.secondary_rune AS old_secondary,
           coalesce(own.primary_rune, i.primary_rune) AS new_primary,
           coalesce(own.secondary_rune, i.secondary_rune) AS new_secondary
    FROM stored_items i JOIN own USING (match_id, champ_name)
)
SELECT *, count(*) AS rows_updated
FROM repaired
WHERE new_primary IS DISTINCT FROM old_primary OR new_secondary IS DISTINCT FROM old_secondary
GROUP BY ALL
