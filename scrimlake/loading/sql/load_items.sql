WITH slots AS (
    SELECT match_id, seat, unnest(item_ids) AS item_id, unnest(range(8)) AS slot
    FROM loaded_champions
),
named AS (
    SELECT match_id, seat, list(coalesce(item_name, 'Unknown') ORDER BY slot) AS items
    FROM slots LEFT JOIN newest_items USING (item_id)
    GROUP BY ALL
)
SELECT match_id, champ_name, primary_rune, secondary_rune,
       items[1] AS item1, items[2] AS item2, items[3] AS item3, items[4] AS item4,
       items[5] AS item5, items[6] AS item6, items[7] AS item7, items[8] AS item8
FROM named JOIN seat_runes USING (match_id, seat)
