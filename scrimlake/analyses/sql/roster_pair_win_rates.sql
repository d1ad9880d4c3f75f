WITH rosters AS (
    SELECT match_id,
           [friend_champ1, friend_champ2, friend_champ3, friend_champ4, friend_champ5] AS friends,
           [enemy_champ1, enemy_champ2, enemy_champ3, enemy_champ4, enemy_champ5] AS enemies
    FROM stored_champs
),
fitting AS (
    SELECT *
    FROM ranked_games
    JOIN (FROM rosters UNION SELECT match_id, enemies, friends FROM rosters) USING (match_id)
    WHERE player_champ <> ''
      AND list_contains(friends, player_champ) AND NOT list_contains(enemies, player_champ)
),
met AS (
    SELECT match_id, username, player_champ, win, 'ally' AS relation, unnest(friends) AS other_champ
    FROM fitting
    UNION
    SELECT match_id, username, player_champ, win, 'enemy', unnest(enemies) FROM fitting
)
SELECT player_champ, relation, other_champ, count(*) AS games, count(*) FILTER (win) AS wins,
       avg(win::INT) AS win_rate
FROM met
WHERE other_champ NOT IN ('', player_champ)
GROUP BY ALL
