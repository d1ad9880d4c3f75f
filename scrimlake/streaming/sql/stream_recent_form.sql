SELECT puuid, count(*)::INT AS games, sum(win::INT)::INT AS wins,
       string_agg(if(win, 'W', 'L'), '' ORDER BY recency) AS form,
       arg_min(match_id, recency) AS last_match_id, max(datetime) AS last_played
FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY datetime DESC, match_id) AS recency
    FROM account_games
    WHERE win IS NOT NULL
)
WHERE recency <= 10
GROUP BY puuid
