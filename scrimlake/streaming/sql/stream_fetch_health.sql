SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 200 AND defect IS NOT NULL) AS unusable,
       count(*) FILTER (defect IS NULL AND fetched_at > datetime + INTERVAL 24 HOURS) AS stale
FROM fetches
GROUP BY ALL
