WITH teams AS (
    SELECT match_id, team_id, sum(damage) AS team_damage, sum(gold_earned) AS team_gold,
           sum(kills) AS team_kills
    FROM seats
    WHERE game_mode = 'Ranked'
    GROUP BY ALL
)
SELECT champ_name, count(*) AS appearances,
       sum(coalesce(damage, 0)) / nullif(sum(team_damage), 0) AS damage_share,
       sum(gold_earned) / nullif(sum(team_gold), 0) AS gold_share,
       sum(kills + assists) / nullif(sum(team_kills), 0) AS kill_participation
FROM seats JOIN teams USING (match_id, team_id)
WHERE champ_name <> ''
GROUP BY champ_name
