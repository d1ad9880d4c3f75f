SELECT fetch_id, match_id, status,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN fits IS NULL THEN 'untracked'
            WHEN NOT fits THEN 'roster_overflow'
       END AS reason
FROM fetches LEFT JOIN tracked_fetches USING (fetch_id)
WHERE reason IS NOT NULL
