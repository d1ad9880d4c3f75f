SELECT match_id, if(backfilled, split_part(match_id, '_', 1), region) AS region, backfilled
FROM (
    SELECT *, region IS NULL AND strpos(match_id, '_') BETWEEN 2 AND 6 AS backfilled FROM matches
)
