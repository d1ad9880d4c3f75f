SELECT poll_id, puuid, polled_at, lag(poll_id) OVER account AS previous_poll_id,
       (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER account)) / 3600e6 AS hours_between
FROM (SELECT DISTINCT * FROM history_polls WHERE status = 200 AND match_ids IS NOT NULL)
WINDOW account AS (PARTITION BY puuid ORDER BY polled_at, poll_id)
QUALIFY len(match_ids) >= requested AND NOT list_has_any(match_ids, lag(match_ids) OVER account)
