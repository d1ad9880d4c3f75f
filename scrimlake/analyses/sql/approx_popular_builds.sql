SELECT champ_name, item1, item2, item3, count(DISTINCT match_id) AS uses
FROM stored_items
WHERE 'Unknown' NOT IN (item1, item2, item3)
GROUP BY champ_name, item1, item2, item3
QUALIFY 1000 * uses >= sum(uses) OVER ()
