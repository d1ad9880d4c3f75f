SELECT puuid,
       (row_number() OVER (PARTITION BY puuid ORDER BY datetime DESC, match_id))::INT AS recency,
       match_id, datetime
FROM account_games
QUALIFY recency <= 10
