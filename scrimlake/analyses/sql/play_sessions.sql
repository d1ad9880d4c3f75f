WITH spans AS (
    SELECT username, match_id, win, datetime,
           datetime + to_seconds(greatest(game_duration, 0)) AS ended
    FROM folded_players JOIN matches USING (match_id)
    WHERE datetime IS NOT NULL
),
flagged AS (
    SELECT *, datetime > max(ended) OVER earlier + INTERVAL 30 MINUTES AS opens
    FROM spans
    WINDOW earlier AS (PARTITION BY username ORDER BY datetime, match_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT username, min(datetime) AS session_start, max(ended) AS session_end, count(*) AS games,
       count(*) FILTER (win) AS wins, count(*) FILTER (NOT win) AS losses
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY datetime) AS sitting
    FROM flagged
)
GROUP BY username, sitting
