WITH RECURSIVE links AS (
    SELECT a.puuid, b.puuid AS partner
    FROM seats a JOIN seats b USING (match_id, team_id)
    WHERE a.puuid <> b.puuid
    GROUP BY ALL
    HAVING count(DISTINCT match_id) >= 2
),
reached (origin, puuid) AS (
    SELECT puuid, puuid FROM links GROUP BY puuid HAVING puuid < min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (puuid) WHERE origin < partner
),
circles AS (SELECT puuid, min(origin) AS group_id FROM reached GROUP BY puuid)
SELECT puuid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE links.puuid = circles.puuid) AS partners,
       puuid IN (SELECT puuid FROM accounts) AS tracked
FROM circles
