SELECT *, lag(patch_id) OVER history AS previous_patch_id,
       lag(pick_rate) OVER history AS previous_pick_rate,
       lag(win_rate) OVER history AS previous_win_rate
FROM (
    SELECT player_champ, patch_id, count(*) AS games,
           games / sum(games) OVER (PARTITION BY patch_id) AS pick_rate, avg(win::INT) AS win_rate
    FROM ranked_games
    WHERE player_champ <> '' AND regexp_full_match(patch_id, '[0-9]+\.[0-9]+')
    GROUP BY player_champ, patch_id
)
WINDOW history AS (
    PARTITION BY player_champ ORDER BY string_split(patch_id, '.')::HUGEINT[], patch_id)
