WITH known AS (FROM stored_items WHERE primary_rune IS NOT NULL AND secondary_rune IS NOT NULL)
SELECT match_id, primary_rune, secondary_rune, count(DISTINCT champ_name) AS champions,
       match_id IN (SELECT match_id FROM documents) AS repairable
FROM (SELECT *, count(DISTINCT champ_name) OVER (PARTITION BY match_id) AS everyone FROM known)
WHERE everyone > 1
GROUP BY match_id, primary_rune, secondary_rune, everyone
HAVING champions = everyone
