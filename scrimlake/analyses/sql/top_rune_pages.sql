WITH pages AS (
    SELECT champ_name,
           [[id FOR id IN primary_perks IF id IS NOT NULL],
            [id FOR id IN secondary_perks IF id IS NOT NULL]] AS styles,
           count(*) AS games, avg(win::INT) AS win_rate
    FROM seats
    WHERE win IS NOT NULL AND champ_name <> ''
    GROUP BY ALL
),
spelled AS (
    SELECT *, array_to_string([array_to_string(style, ',') FOR style IN styles], '/') AS page,
           (SELECT map(list(rune_id), list(rune_name)) FROM pinned_runes) AS catalog
    FROM pages
    WHERE len(styles[1]) > 0 AND len(styles[2]) > 0
)
SELECT champ_name,
       (row_number() OVER (PARTITION BY champ_name ORDER BY games DESC, page))::INT AS place, page,
       array_to_string([
           array_to_string([coalesce(catalog[id], 'Unknown (' || id || ')') FOR id IN style], ',')
           FOR style IN styles], '/') AS rune_names,
       games, win_rate
FROM spelled
QUALIFY place <= 3
