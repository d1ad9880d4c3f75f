WITH played AS (
    SELECT username, match_id, game_mode, win, datetime,
           datetime + to_seconds(greatest(game_duration, 0)) AS ended
    FROM folded_players JOIN matches USING (match_id)
    WHERE datetime IS NOT NULL
)
SELECT username, situation, count(*) AS games, count(*) FILTER (win) AS wins,
       avg(win::INT) AS win_rate
FROM (
    SELECT game.username, game.win,
           CASE WHEN earlier.ended IS NULL OR game.datetime > earlier.ended + INTERVAL 30 MINUTES
                THEN 'rested'
                WHEN game.datetime < earlier.ended OR earlier.win IS NULL THEN 'unclear'
                WHEN earlier.win THEN 'after_win'
                ELSE 'after_loss'
           END AS situation
    FROM played AS game
    LEFT JOIN played AS earlier
      ON earlier.username = game.username
     AND (earlier.datetime, earlier.match_id) < (game.datetime, game.match_id)
    WHERE game.game_mode = 'Ranked' AND game.win IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game.username, game.match_id
        ORDER BY earlier.ended DESC, earlier.datetime DESC, earlier.match_id DESC) = 1
)
GROUP BY ALL
