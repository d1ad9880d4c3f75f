WITH numbers AS (
    SELECT version, [part::HUGEINT FOR part IN string_split(version, '.')[1:2]] AS number
    FROM (SELECT version FROM item_catalogs UNION SELECT patch_id FROM documents)
    WHERE regexp_matches(version, '^[0-9]+\.[0-9]+(\.|$)')
),
in_force AS (
    SELECT patch.version AS patch_id, min(list_position) AS list_position
    FROM item_catalogs
    JOIN numbers published USING (version)
    JOIN numbers patch ON published.number <= patch.number
    GROUP BY ALL
),
held AS (
    SELECT patch_id, win, participants, unnest(list_distinct(item_ids[1:6])) AS item_id
    FROM (SELECT *, count(*) OVER (PARTITION BY patch_id) AS participants FROM seats)
)
SELECT patch_id, item_id, coalesce(item_name, 'Unknown') AS item_name, count(*) AS holders,
       count(*) / max(participants) AS pick_rate, avg(win::INT) AS win_rate
FROM held LEFT JOIN in_force USING (patch_id) LEFT JOIN catalog_items USING (list_position, item_id)
WHERE item_id <> 0
GROUP BY ALL
