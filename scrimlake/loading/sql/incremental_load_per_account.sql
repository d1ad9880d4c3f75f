WITH marks AS (
    SELECT username, max(datetime) AS mark
    FROM folded_players JOIN matches USING (match_id)
    GROUP BY username
)
SELECT match_id, username, datetime, mark,
       coalesce((SELECT max(datetime) FROM matches) >= datetime, false) AS behind_global_mark
FROM loaded_players
ANTI JOIN folded_players USING (match_id, username)
LEFT JOIN marks USING (username)
WHERE mark IS NULL OR datetime > mark
