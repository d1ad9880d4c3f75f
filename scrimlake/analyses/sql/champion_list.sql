WITH built AS (SELECT * FROM players SEMI JOIN builds USING (match_id, player_champ))
SELECT role, champ, (row_number() OVER (PARTITION BY role ORDER BY champ) - 1)::INT AS menu_number
FROM (
    SELECT 'player' AS role, player_champ AS champ FROM built
    UNION
    SELECT 'opponent', opposing_champ FROM built WHERE opposing_champ IS NOT NULL
)
