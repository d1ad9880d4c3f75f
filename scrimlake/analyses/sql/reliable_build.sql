WITH RECURSIVE candidates AS (
    SELECT player_champ, slot, item, count(*) AS games, count(*) FILTER (win) AS wins,
           (wins + 1.9208 - 1.96 * sqrt(wins * (games - wins) / games + 0.9604))
               / (games + 3.8416) AS score
    FROM players
    JOIN matches USING (match_id)
    JOIN (SELECT DISTINCT * FROM slot_items) USING (match_id, player_champ)
    WHERE win IS NOT NULL AND game_duration > 600 AND item <> 'Unknown'
    GROUP BY player_champ, slot, item
    HAVING wins > 0
),
filled (player_champ, taken) AS (
    SELECT DISTINCT player_champ, []::VARCHAR[] FROM candidates
    UNION ALL
    SELECT f.player_champ, list_append(taken, first(item ORDER BY score DESC, item))
    FROM filled f
    LEFT JOIN candidates c
      ON c.player_champ = f.player_champ AND slot = len(taken) + 1
     AND NOT list_contains(taken, item)
    WHERE len(taken) < 6
    GROUP BY f.player_champ, taken
)
SELECT candidates.*
FROM candidates JOIN filled USING (player_champ)
WHERE len(taken) = 6 AND taken[slot] = item
