WITH RECURSIVE subsets AS (
    SELECT player_champ, win, items, count(*) OVER (PARTITION BY player_champ) AS total,
           []::VARCHAR[] AS members
    FROM hands
    UNION ALL
    SELECT player_champ, win, items, total, list_append(members, item)
    FROM (SELECT *, unnest(items) AS item FROM subsets WHERE len(members) < 6)
    WHERE len(members) = 0 OR item > members[-1]
)
SELECT player_champ, array_to_string(members, ' + ') AS item_set, len(members)::INT AS set_size,
       count(*) AS games, games / total AS support, avg(win::INT) AS win_rate
FROM subsets
WHERE len(members) >= 2
GROUP BY player_champ, members, total
HAVING games >= 3 AND 20 * games >= total
