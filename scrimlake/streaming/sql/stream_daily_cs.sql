SELECT puuid, champ_name, datetime::DATE AS play_date, count(*) AS games, sum(g.cs)::BIGINT AS cs,
       sum(g.cs) / (sum(game_duration) / 60) AS cs_per_min
FROM account_games g
WHERE game_duration > 600 AND champ_name <> ''
GROUP BY ALL
