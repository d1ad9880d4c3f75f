WITH duels AS (
    SELECT p.lane, o.champ_name AS opposing_champ, p.champ_name, p.win
    FROM seats p
    JOIN seats o ON o.match_id = p.match_id AND o.lane = p.lane AND o.team_id <> p.team_id
    WHERE p.game_mode = 'Ranked' AND p.win IS NOT NULL
      AND p.lane IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM')
    QUALIFY row_number() OVER (PARTITION BY p.match_id, p.seat ORDER BY o.seat) = 1
),
records AS (
    SELECT lane, opposing_champ, champ_name, count(*) AS games, count(*) FILTER (win) AS wins,
           (wins + 1.9208 - 1.96 * sqrt(wins * (games - wins) / games + 0.9604))
               / (games + 3.8416) AS score
    FROM duels
    WHERE champ_name <> '' AND opposing_champ <> ''
    GROUP BY lane, opposing_champ, champ_name
    HAVING wins > 0
)
SELECT lane, opposing_champ,
       (row_number() OVER (PARTITION BY lane, opposing_champ ORDER BY score DESC, champ_name))::INT
           AS place,
       champ_name, games, wins, score
FROM records
QUALIFY place <= 3
