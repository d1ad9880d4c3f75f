WITH listed AS (
    SELECT puuid, polled_at, unnest(match_ids) AS match_id FROM history_polls WHERE status = 200
)
SELECT match_id, min(polled_at) AS first_listed_at, count(DISTINCT listed.puuid) AS accounts,
       count(DISTINCT fetch_id) AS attempts, last(status ORDER BY fetch_id) AS last_status
FROM listed
ANTI JOIN stored_matches USING (match_id)
ANTI JOIN documents USING (match_id)
LEFT JOIN match_docs USING (match_id)
WHERE match_id IS NOT NULL
GROUP BY match_id
