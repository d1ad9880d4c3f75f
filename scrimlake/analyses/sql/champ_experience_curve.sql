SELECT player_champ, pow(2, floor(log2(number)))::BIGINT AS from_game, count(*) AS games,
       count(DISTINCT username) AS players, avg(win::INT) AS win_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY username, player_champ ORDER BY datetime, match_id)
               AS number
    FROM folded_players JOIN matches USING (match_id)
    WHERE datetime IS NOT NULL AND win IS NOT NULL AND player_champ <> ''
)
GROUP BY ALL
