SELECT lower(trim(game_name, ' ')) AS username, lower(trim(tag_line, ' ')) AS tag,
       last(l.puuid ORDER BY lookup_id) FILTER (l.puuid IS NOT NULL) AS puuid,
       count(l.puuid) > 0 AS resolved, count(*) AS lookups
FROM account_lookups l
GROUP BY ALL
