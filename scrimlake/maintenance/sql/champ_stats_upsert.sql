WITH incoming AS (
    SELECT match_id, champ_name, gold_earned, kills, deaths, assists, cs, vision_score
    FROM fetched_seats SEMI JOIN stored_matches USING (match_id)
    WHERE champ_name <> ''
      AND fetch_id IN (SELECT max(fetch_id) FROM fetches WHERE defect IS NULL GROUP BY match_id)
    QUALIFY row_number() OVER (PARTITION BY match_id, champ_name ORDER BY seat) = 1
)
SELECT match_id, champ_name,
       if(EXISTS (FROM figures f WHERE f.match_id = c.match_id AND f.player_champ = c.champ_name),
          'update', 'insert') AS action,
       gold_earned, kills, deaths, assists, cs, vision_score
FROM (FROM incoming EXCEPT FROM stored_champ_stats) c
