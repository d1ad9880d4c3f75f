SELECT puuid, username, count(*) AS fetches, count(defect) AS bad_fetches,
       count(DISTINCT match_id) FILTER (status = 200) AS matches_seen,
       count(*) FILTER (fetch_id IN (SELECT fetch_id FROM loaded_matches)) AS matches_inserted
FROM fetches LEFT JOIN accounts USING (puuid)
GROUP BY puuid, username
