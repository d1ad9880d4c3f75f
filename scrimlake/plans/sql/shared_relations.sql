-- Relations that the cross-check queries may use. DuckDB ignores those that a query does not.
WITH accounts AS (
    SELECT puuid, lower(trim(game_name, ' ')) AS username
    FROM account_lookups
    WHERE puuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY lookup_id DESC) = 1
),
parsed_fetches AS (
    SELECT fetch_id, match_id, puuid, fetched_at, status,
           coalesce(json_valid(body), false) AS well_formed,
           json_transform(CASE WHEN json_valid(body) THEN body END, '{"info": {
               "gameCreation": "BIGINT", "gameDuration": "INTEGER", "gameVersion": "VARCHAR",
               "gameMode": "VARCHAR", "queueId": "INTEGER",
               "participants": [{
                   "puuid": "VARCHAR", "win": "BOOLEAN", "championName": "VARCHAR",
                   "lane": "VARCHAR", "teamId": "INTEGER",
                   "item0": "INTEGER", "item1": "INTEGER", "item2": "INTEGER", "item3": "INTEGER",
                   "item4": "INTEGER", "item5": "INTEGER", "item6": "INTEGER", "item7": "INTEGER",
                   "goldEarned": "BIGINT", "totalMinionsKilled": "BIGINT",
                   "neutralMinionsKilled": "BIGINT", "visionScore": "BIGINT", "kills": "BIGINT",
                   "deaths": "BIGINT", "assists": "BIGINT", "totalDamageDealtToChampions": "BIGINT",
                   "perks": {"styles": [{"selections": [{"perk": "INTEGER"}]}]}
               }]}}').info AS info
    FROM match_docs
),
fetches AS (
    SELECT *,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
                WHEN NOT well_formed THEN 'bad_json'
                WHEN info.gameCreation IS NULL OR info.gameDuration IS NULL
                     OR info.gameVersion IS NULL OR info.participants IS NULL THEN 'missing_field'
                WHEN length(match_id) > 20 OR length(info.gameMode) > 20
                     OR len([p FOR p IN info.participants
                             IF length(p.championName) > 20 OR length(p.lane) > 20]) > 0
                THEN 'too_long'
           END AS defect,
           array_to_string(string_split(info.gameVersion, '.')[1:2], '.') AS patch_id,
           epoch_ms(info.gameCreation) AS datetime,
           info.gameDuration::DOUBLE AS game_duration,
           CASE WHEN info.gameMode = 'CLASSIC' AND info.queueId IN (420, 440) THEN 'Ranked'
                WHEN info.gameMode = 'CLASSIC' THEN 'Norms'
                ELSE coalesce(info.gameMode, 'Unknown')
           END AS game_mode
    FROM parsed_fetches
),
-- The participants of every sound fetch.
fetched_seats AS (
    SELECT fetch_id, match_id, patch_id, datetime, game_duration, game_mode, seat::INTEGER AS seat,
           p.puuid, p.championName AS champ_name, p.lane, p.teamId AS team_id, p.win,
           coalesce(p.goldEarned, 0) AS gold_earned, coalesce(p.kills, 0) AS kills,
           coalesce(p.deaths, 0) AS deaths, coalesce(p.assists, 0) AS assists,
           coalesce(p.totalMinionsKilled, 0) + coalesce(p.neutralMinionsKilled, 0) AS cs,
           coalesce(p.visionScore, 0) AS vision_score, p.totalDamageDealtToChampions AS damage,
           [p.item0, p.item1, p.item2, p.item3, p.item4, p.item5, p.item6, p.item7] AS item_ids,
           [s.perk FOR s IN p.perks.styles[1].selections] AS primary_perks,
           [s.perk FOR s IN p.perks.styles[2].selections] AS secondary_perks
    FROM (
        SELECT * EXCLUDE (puuid, info), unnest(info.participants) AS p,
               generate_subscripts(info.participants, 1) AS seat
        FROM fetches
        WHERE defect IS NULL
    )
),
-- Sound fetches with a tracked participant, and whether both sides fit a roster.
tracked_fetches AS (
    SELECT fetch_id, friend_team,
           count(*) FILTER (team_id IS NOT DISTINCT FROM friend_team) <= 5
               AND count(*) FILTER (team_id IS DISTINCT FROM friend_team) <= 5 AS fits
    FROM (
        SELECT fetch_id, team_id AS friend_team
        FROM fetched_seats JOIN accounts USING (puuid)
        QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY seat) = 1
    ) JOIN fetched_seats USING (fetch_id)
    GROUP BY ALL
),
documents AS (
    SELECT * EXCLUDE (info)
    FROM fetches
    WHERE defect IS NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetch_id) = 1
),
seats AS (
    SELECT * FROM fetched_seats SEMI JOIN documents USING (fetch_id)
),
loaded_matches AS (
    SELECT * FROM documents JOIN tracked_fetches USING (fetch_id)
),
loaded_players AS (
    SELECT *
    FROM seats JOIN accounts USING (puuid)
    QUALIFY row_number() OVER (PARTITION BY match_id, username ORDER BY seat) = 1
),
loaded_champions AS (
    SELECT *
    FROM seats SEMI JOIN (FROM loaded_matches WHERE fits) USING (match_id)
    WHERE champ_name <> ''
    QUALIFY row_number() OVER (PARTITION BY match_id, champ_name ORDER BY seat) = 1
),
loaded_row_counts AS (
    SELECT match_id, datetime,
           (SELECT count(*) FROM loaded_players p WHERE p.match_id = m.match_id) AS player_rows,
           fits::BIGINT AS roster_rows,
           (SELECT count(*) FROM loaded_champions c WHERE c.match_id = m.match_id) AS item_rows,
           (SELECT count(*) FROM loaded_champions c WHERE c.match_id = m.match_id) AS stat_rows
    FROM loaded_matches m
),
new_matches AS (
    SELECT *
    FROM (SELECT *, (SELECT max(datetime) FROM stored_matches) AS mark FROM loaded_matches)
    ANTI JOIN stored_matches USING (match_id)
    WHERE mark IS NULL OR datetime > mark
),
account_games AS (
    SELECT *
    FROM seats SEMI JOIN accounts USING (puuid)
    QUALIFY row_number() OVER (PARTITION BY match_id, puuid ORDER BY seat) = 1
),
catalog_items AS (
    SELECT list_position, version, try_cast(entry.key AS INTEGER) AS item_id,
           entry.value ->> 'name' AS item_name
    FROM item_catalogs, json_each(CASE WHEN json_valid(body) THEN body END, '$.data') AS entry
    WHERE regexp_full_match(entry.key, '[+-]?[0-9]+') AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_position, item_id ORDER BY entry.id DESC) = 1
),
newest_items AS (
    SELECT * FROM catalog_items WHERE list_position = (SELECT min(list_position) FROM item_catalogs)
),
pinned_runes AS (
    SELECT try_cast(rune ->> 'id' AS INTEGER) AS rune_id, rune ->> 'name' AS rune_name
    FROM (
        SELECT unnest(runes) AS rune, generate_subscripts(runes, 1) AS place
        FROM (
            SELECT json_extract(if(json_valid(body), body, NULL), '$[*].slots[*].runes[*]') AS runes
            FROM rune_catalogs
            WHERE version = '14.6.1'
        )
    )
    WHERE rune_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rune_id ORDER BY place DESC) = 1
),
seat_runes AS (
    SELECT match_id, seat, champ_name,
           coalesce(one.rune_name, 'Unknown (' || primary_perks[1] || ')') AS primary_rune,
           coalesce(two.rune_name, 'Unknown (' || secondary_perks[1] || ')') AS secondary_rune
    FROM seats
    LEFT JOIN pinned_runes one ON one.rune_id = primary_perks[1]
    LEFT JOIN pinned_runes two ON two.rune_id = secondary_perks[1]
),
matches AS (SELECT DISTINCT * FROM stored_matches),
players AS (SELECT DISTINCT * FROM stored_player_info),
figures AS (SELECT DISTINCT * RENAME (champ_name AS player_champ) FROM stored_champ_stats),
builds AS (
    SELECT * RENAME (champ_name AS player_champ), [item1, item2, item3, item4, item5, item6] AS six
    FROM stored_items
),
folded_players AS (
    SELECT * REPLACE (lower(trim(p.username, ' ')) AS username)
    FROM players p
    QUALIFY row_number() OVER (
        PARTITION BY match_id, lower(trim(p.username, ' ')) ORDER BY p.username) = 1
),
ranked_games AS (
    SELECT * FROM players JOIN matches USING (match_id) WHERE game_mode = 'Ranked' AND win NOTNULL
),
farmed_games AS (
    SELECT username, match_id, player_champ, datetime, cs / (game_duration / 60) AS cs_per_min
    FROM folded_players JOIN matches USING (match_id) JOIN figures USING (match_id, player_champ)
    WHERE game_duration > 600 AND datetime IS NOT NULL AND cs IS NOT NULL
),
slot_items AS (
    SELECT *
    FROM (
        SELECT match_id, player_champ, unnest(six) AS item, unnest([1, 2, 3, 4, 5, 6]) AS slot
        FROM builds
    )
    WHERE item IS NOT NULL
),
slot_rates AS (
    SELECT player_champ, slot, item, count(*) AS games, count(*) FILTER (win) AS wins,
           wins / games AS win_rate,
           (row_number() OVER (PARTITION BY player_champ, slot ORDER BY win_rate DESC, item))::INT
               AS place
    FROM stored_player_info JOIN slot_items USING (match_id, player_champ)
    WHERE win IS NOT NULL
    GROUP BY player_champ, slot, item
),
-- Decided games with the sorted set of items that they hold.
hands AS (
    SELECT match_id, username, player_champ, opposing_champ, win,
           list_sort(list(DISTINCT item)) AS items
    FROM players JOIN slot_items USING (match_id, player_champ)
    WHERE win IS NOT NULL AND item <> 'Unknown'
    GROUP BY ALL
)
