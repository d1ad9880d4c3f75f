WITH flagged AS (
    SELECT *, datetime + to_seconds(greatest(game_duration, 0)) AS ended,
           datetime > max(ended) OVER earlier + INTERVAL 30 MINUTES AS opens
    FROM account_games
    WINDOW earlier AS (PARTITION BY puuid ORDER BY datetime, match_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT puuid, min(datetime) AS session_start, max(ended) AS session_end, count(*) AS games,
       count(*) FILTER (win) AS wins
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY puuid ORDER BY datetime) AS sitting
    FROM flagged
)
GROUP BY puuid, sitting
