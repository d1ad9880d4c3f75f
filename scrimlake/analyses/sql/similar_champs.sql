WITH profiles AS (
    SELECT player_champ, item, count(DISTINCT match_id) AS uses,
           sqrt(sum(uses * uses) OVER (PARTITION BY player_champ)) AS norm
    FROM slot_items
    WHERE item <> 'Unknown'
    GROUP BY player_champ, item
),
cosines AS (
    SELECT a.player_champ AS champ_name, b.player_champ AS other_champ,
           sum(a.uses * b.uses) / max(a.norm * b.norm) AS similarity, count(*) AS shared_items
    FROM profiles a JOIN profiles b ON a.item = b.item AND a.player_champ <> b.player_champ
    GROUP BY ALL
)
SELECT champ_name,
       (row_number() OVER (
           PARTITION BY champ_name ORDER BY round(similarity, 9) DESC, other_champ))::INT AS place,
       other_champ, similarity, shared_items
FROM cosines
QUALIFY place <= 5
