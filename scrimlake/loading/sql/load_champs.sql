SELECT match_id,
       friends[1] AS friend_champ1, friends[2] AS friend_champ2, friends[3] AS friend_champ3,
       friends[4] AS friend_champ4, friends[5] AS friend_champ5,
       enemies[1] AS enemy_champ1, enemies[2] AS enemy_champ2, enemies[3] AS enemy_champ3,
       enemies[4] AS enemy_champ4, enemies[5] AS enemy_champ5
FROM (
    SELECT match_id,
           list(champ_name ORDER BY seat) FILTER (team_id IS NOT DISTINCT FROM friend_team)
               AS friends,
           list(champ_name ORDER BY seat) FILTER (team_id IS DISTINCT FROM friend_team) AS enemies
    FROM seats JOIN tracked_fetches USING (fetch_id)
    WHERE fits
    GROUP BY match_id
)
