SELECT player_champ,
       (row_number() OVER (PARTITION BY player_champ ORDER BY games DESC, wins DESC, build))::INT
           AS place,
       build, games, wins, wins / games AS win_rate
FROM (
    SELECT player_champ, array_to_string(items, ' + ') AS build, count(*) AS games,
           count(*) FILTER (win) AS wins
    FROM hands
    WHERE len(items) = 6
    GROUP BY ALL
)
QUALIFY place <= 5
