SELECT folded AS username, count(DISTINCT spelling) AS spellings, count(*) AS rows_before,
       count(DISTINCT match_id) AS rows_after,
       (SELECT count(DISTINCT puuid) FROM account_lookups
        WHERE lower(trim(game_name, ' ')) = folded) AS accounts
FROM (
    SELECT match_id, username AS spelling, lower(trim(username, ' ')) AS folded
    FROM stored_player_info
)
GROUP BY folded
