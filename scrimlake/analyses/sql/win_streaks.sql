WITH numbered AS (
    SELECT username, win,
           row_number() OVER (PARTITION BY username ORDER BY datetime, match_id) AS number,
           row_number() OVER (PARTITION BY username, win ORDER BY datetime, match_id) AS of_kind
    FROM folded_players JOIN matches USING (match_id)
    WHERE game_mode = 'Ranked' AND win IS NOT NULL AND datetime IS NOT NULL
),
streaks AS (
    SELECT username, win, count(*) AS size, max(number) AS ends_at
    FROM numbered
    GROUP BY username, win, number - of_kind
)
SELECT username, sum(size)::BIGINT AS games, max(if(win, size, 0)) AS longest_wins,
       max(if(win, 0, size)) AS longest_losses,
       arg_max(if(win, size, -size), ends_at) AS current_streak
FROM streaks
GROUP BY username
