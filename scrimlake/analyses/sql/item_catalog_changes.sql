WITH steps AS (
    SELECT list_position, version, lead(list_position) OVER (ORDER BY list_position) AS older
    FROM item_catalogs
    QUALIFY older IS NOT NULL
),
old_items AS (
    SELECT s.list_position, item_id, item_name AS old_name, true AS was_listed
    FROM steps s JOIN catalog_items i ON i.list_position = s.older
),
new_items AS (
    SELECT list_position, item_id, item_name AS new_name, true AS is_listed FROM catalog_items
)
SELECT list_position, item_id, version,
       CASE WHEN was_listed IS NULL THEN 'added'
            WHEN is_listed IS NULL THEN 'removed'
            WHEN old_name IS DISTINCT FROM new_name THEN 'renamed'
       END AS change,
       old_name, new_name
FROM old_items FULL JOIN new_items USING (list_position, item_id) JOIN steps USING (list_position)
WHERE change IS NOT NULL
