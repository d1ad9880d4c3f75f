SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY wins / games DESC, games DESC, username))::INT AS place,
       username, games, wins, wins / games AS win_rate
FROM (
    SELECT date_trunc('week', datetime)::DATE AS week_start, username, count(*) AS games,
           count(*) FILTER (win) AS wins
    FROM folded_players JOIN matches USING (match_id)
    WHERE game_mode = 'Ranked' AND win IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
WHERE games >= 3
QUALIFY place <= 10
