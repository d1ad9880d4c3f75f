WITH known AS (
    SELECT *, count(*) OVER matchup AS all_games, sum(win::INT) OVER matchup AS all_wins
    FROM hands
    WHERE player_champ NOT IN ('', 'Unknown') AND opposing_champ NOT IN ('', 'Unknown')
    WINDOW matchup AS (PARTITION BY player_champ, opposing_champ)
)
SELECT player_champ, opposing_champ, item, count(*) AS games_with,
       all_games - games_with AS games_without, sum(win::INT) / games_with AS win_rate_with,
       (all_wins - sum(win::INT)) / games_without AS win_rate_without,
       win_rate_with - win_rate_without AS lift
FROM (SELECT *, unnest(items) AS item FROM known)
GROUP BY player_champ, opposing_champ, item, all_games, all_wins
HAVING games_without > 0
